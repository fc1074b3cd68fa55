"""Finding secrets in texts: patterns, and encoded keys confirmed by their structure.

A long base64 or hexadecimal run is reported as a key only if it decodes to a
well-formed key encoding (nested lengths that fill the data exactly), and a
dotted run as a signed token only if its header decodes to JSON naming an
algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from perfroll.llm.tokens import add_columns

#: Patterns by kind, with the group and the least length a match needs; failing matches are dropped.
PATTERNS = {
    "assign": (re.compile(r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: What structure confirms: signed tokens and encoded keys.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
ARMOURED = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----([^-]+)-----END \1PRIVATE KEY-----")
#: Where base64 may begin a key: a DER sequence or the name of OpenSSH's format.
BEGINNING = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nrt]))(?=M[A-P]|b3BlbnNzaC1rZXktdjEA)(?=[A-Za-z0-9+/_-]{40})")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: What stands between two lines of one key: line breaks, also escaped ones, and the marks of strings and comments.
GAP = re.compile(r"""(?:\\+[nrt]|["']\s*\+\s*["']|[\s"',;#*>\\])+""")
HEXED = re.compile(r"(?:[0-9a-fA-F]{2}){24,}")
KINDS = (*PATTERNS, "signed_token", "key")
#: Only texts in which this occurs can hold any of the above.
SUSPECT = "|".join(
    [
        r"(?:[pP][aA][sS][sS][wW](?:[oO][rR])?[dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*[:=]",
        "AKIA[A-Z0-9]{16}",
        "[0-9a-f]{24}",
        "eyJ[A-Za-z0-9_-]+[.]",
        "PRIVATE KEY-----",
        "[A-Za-z0-9+/_-]{40}",
    ]
)


def decoded(text: str) -> bytes:
    """Bytes of base64 in either alphabet, padded or not; empty if it is none."""
    plain = re.sub(r"\s|=", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def nested(data: bytes) -> list[int] | None:
    """Tags of DER values that fill ``data`` exactly, at every depth; None if they don't."""
    tags, open_parts = [], [(0, len(data))]
    while open_parts:
        at, end = open_parts.pop()
        while at < end:
            if end - at < 2:
                return None
            tag, size, at = data[at], data[at + 1], at + 2
            if size & 0x80:
                width = size & 0x7F
                if not 1 <= width <= 4 or at + width > end:
                    return None
                size, at = int.from_bytes(data[at : at + width]), at + width
            if at + size > end:
                return None
            tags.append(tag)
            if tag & 0x20:
                open_parts.append((at, at + size))
            at += size
    return tags


def is_key(data: bytes) -> bool:
    """Whether this is an encoded key: a DER sequence with a number or bit string, or an OpenSSH key."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):
            at += 4 + int.from_bytes(data[at : at + 4])
        return at + 4 <= len(data)
    if len(data) < 24 or data[0] != 0x30:
        return False
    tags = nested(data)
    return tags is not None and tags.count(0x30) <= len(tags) - 2 and bool({0x02, 0x03, 0x04} & set(tags[1:]))


def key_size(data: bytes) -> int:
    """Bytes that the key beginning with ``data`` takes; more than ``data`` has if its lengths are still to come."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):
            at += 4 + int.from_bytes(data[at : at + 4])
        keys, at = int.from_bytes(data[at : at + 4]), at + 4
        for _ in range(min(keys, 16) + 1):
            at += 4 + int.from_bytes(data[at : at + 4])
        return at
    width = data[1] & 0x7F if data[1] & 0x80 else 0
    return 2 + width + (int.from_bytes(data[2 : 2 + width]) if width else data[1])


def encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of every base64 key, on one line or wrapped over several."""
    done = 0
    for m in BEGINNING.finditer(text):
        if m.start() < done:
            continue
        # The key's own lengths tell how many of the following lines belong to it.
        line = ENCODED.match(text, m.start())
        lines, have, wanted = [line[0]], len(line[0].rstrip("=")), 0
        while not line[0].endswith("="):
            if have * 3 // 4 >= wanted:
                wanted = key_size(decoded("".join(lines)[: have // 4 * 4]))
            gap = GAP.match(text, line.end())
            following = gap and ENCODED.match(text, gap.end())
            if have * 3 // 4 >= wanted or wanted > len(text) or not following:
                break
            line = following
            lines.append(line[0])
            have += len(line[0].rstrip("="))
        if is_key(decoded("".join(lines))):
            done = line.end()
            yield m.start(), done


def is_signed_header(text: str) -> bool:
    """Whether this encodes a JSON object that names an algorithm."""
    try:
        header = json.loads(decoded(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_in(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in KINDS, end) of every secret, in this order."""
    found = {(m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(PATTERNS.values()) for m in pattern.finditer(text) if len(m[group]) >= least}
    signed, key = len(PATTERNS), len(PATTERNS) + 1
    found |= {(m.start(), signed, m.end()) for m in SIGNED.finditer(text) if is_signed_header(m[1])}
    armoured = [m.span() for m in ARMOURED.finditer(text) if is_key(decoded(GAP.sub("", m[2])))]
    found |= {(i, key, j) for i, j in armoured}
    found |= {(i, key, j) for i, j in encoded_keys(text) if not any(a < i < b for a, b in armoured)}
    found |= {(m.start(), key, m.end()) for m in HEXED.finditer(text) if is_key(bytes.fromhex(m[0]))}
    return sorted(found)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (in characters, end exclusive) of every secret in the whole text.

    They are ordered by start, then kind.  Null and empty texts have none.
    Repeated rows each get a result; a column named ``secrets`` is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(texts: pa.Array) -> list:
        rows: list = [[] for _ in range(len(texts))]
        suspect = pc.fill_null(pc.match_substring_regex(texts, SUSPECT), False)
        for at in pc.indices_nonzero(suspect).to_pylist():
            rows[at] = [{"kind": KINDS[k], "start": i, "end": j} for i, k, j in find_in(texts[at].as_py())]
        return [pa.array(rows, kind)]

    return add_columns(docs, text, find, {"secrets": "array<struct<kind:string,start:int,end:int>>"})
