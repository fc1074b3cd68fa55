"""Licences of a small made-up tree of files."""

from importlib import resources

from perfroll.llm import licences

APACHE = "Licensed under the Apache License, Version 2.0."


def test_notices_and_inheritance(spark):
    files = {
        "LICENSE": "Released under the MIT License.",
        "a/x.py": "code\nmore",
        "a/y.py": f"# {APACHE}\ncode",
        "a/COPYING.txt": "This work is licensed under the GNU General Public License, version 3.",
        "a/b/c/z.py": None,
        "a/b/LICENSE": "nothing known: a licence of our own for friends and neighbours only",
        "ab/w.py": "",
        "ab/v.py": "you need a driving license to rent one of these fine old cars in the city",
        "/abs/q.py": "word " * 50_000,
        "n.py": "see LICENSE",
        None: "free",
    }
    rows = [*files.items(), ("a/x.py", "code\nmore")]
    found = {r.path: (r.licence, r.found_in) for r in licences.find_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "LICENSE": ("MIT", "LICENSE"),
        "a/x.py": ("GPL-3.0", "a"),
        "a/y.py": ("Apache-2.0", "a/y.py"),
        "a/COPYING.txt": ("GPL-3.0", "a/COPYING.txt"),
        "a/b/c/z.py": (None, "a/b"),
        "a/b/LICENSE": (None, "a/b/LICENSE"),
        "ab/w.py": ("MIT", ""),
        "ab/v.py": ("MIT", ""),
        "/abs/q.py": ("MIT", ""),
        "n.py": ("MIT", ""),
        None: (None, None),
    }


GPL = """/*
 * This file is part of Foo.
 *
 * Foo is free software: you can redistribute it and/or modify it under the
 * terms of the GNU General Public License as published by the Free Software
 * Foundation, either version {} of the License, or (at your option) any later
 * version.
 *
 * Foo is distributed in the hope that it will be useful, but WITHOUT ANY
 * WARRANTY; without even the implied warranty of MERCHANTABILITY.
 */
int main() {{ return 0; }}
"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */
#include <stdio.h>
"""


def licence_text(name):
    return resources.files("perfroll.llm").joinpath("licence_texts", f"{name}.txt").read_text()


def test_wrapped_headers_and_full_texts(spark):
    bsd = "".join(f"# {line}\n" for line in licence_text("BSD-3-Clause").replace("The Regents of the University of California", "2019 Jo Doe").splitlines())
    files = {
        "gpl3.c": (GPL.format(3), "GPL-3.0"),
        "gpl2.c": (GPL.format(2), "GPL-2.0"),
        "lesser.c": (GPL.format(3).replace("GNU General", "GNU Lesser General"), "LGPL-3.0"),
        "mpl.c": (MPL, "MPL-2.0"),
        "bsd3.py": (f"{bsd}\nimport os\n", "BSD-3-Clause"),
        "prose.txt": ("A fine day.\nLicensed under CC BY-NC 4.0.\nIt rained later.", "CC-BY-NC-4.0"),
        "tag.rs": ("// SPDX-License-Identifier: EUPL-1.2\nfn main() {}", "EUPL-1.2"),
        "wrapped.md": ("Some tool of mine. It is released under the\nMIT License.\nHave fun.", "MIT"),
        **{f"{name}/LICENSE": (licence_text(name), name) for name in ("Apache-2.0", "BSD-2-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MIT", "ISC", "MPL-2.0", "CC-BY-SA-4.0")},
    }
    found = licences.find_licences(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string"))
    assert {r.path: (r.licence, r.found_in) for r in found.collect()} == {p: (name, p) for p, (_, name) in files.items()}


def test_empty_table(spark):
    assert licences.find_licences(spark.createDataFrame([], "path string, text string")).count() == 0
