"""Secret scans over texts whose credentials are all made up for the test."""

import base64
import json
import re

from pyspark.sql import functions as F

from perfroll.llm import secrets


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x82]) + len(body).to_bytes(2)
    return bytes([tag]) + size + body


def b64(data, url=False):
    return (base64.urlsafe_b64encode(data).rstrip(b"=") if url else base64.b64encode(data)).decode()


# Made-up key: numbers without any meaning in the encoding of a private key.
KEY = der(0x30, der(0x02, b"\0"), der(0x02, bytes(range(1, 65))), der(0x02, bytes(range(64, 200))))
TOKEN = ".".join([b64(json.dumps({"alg": "HS256", "typ": "JWT"}).encode(), True), b64(b'{"sub":"made up"}', True), b64(b"x" * 32, True)])


def plain_base(text):
    """The three patterns applied one by one, written apart from the library."""
    found = []
    for k, (pattern, group, least) in enumerate(
        [
            (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            (r"AKIA[A-Z0-9]+", 0, 20),
            (r"[0-9a-f]+", 0, 24),
        ]
    ):
        found += [(m.start(), k, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(("assign", "access", "hex")[k], i, j) for i, k, j in sorted(found)]


def test_spans(spark):
    texts = [
        None,
        "",
        'é😀 PassWord = "abcdef1" and token: abc',
        "secret: token: abcdefgh toKen:=x ſecret: abcdefgh",
        "AKIA" + "A" * 16 + " AKIA" + "B" * 15 + " " + "0f" * 12 + " " + "0f" * 11,
        f"api_key={'f' * 30}",
        f"bearer {TOKEN} end",
        f"key {b64(KEY)} and broken {b64(KEY[:-1])}",
        "-----BEGIN RSA PRIVATE KEY-----\n" + re.sub("(.{64})", r"\1\n", b64(KEY)) + "\n-----END RSA PRIVATE KEY-----",
        KEY.hex() + "\n" + (b"\x31" + KEY).hex(),
        "word " * 100_000 + "passwd=1234567",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(2, texts[2])], "doc_id long, text string").withColumn("Secrets", F.lit(1))
    rows = [(r.doc_id, [tuple(s) for s in r.secrets]) for r in secrets.find_secrets(docs).collect()]
    assert len(rows) == len(texts) + 1
    for i, found in rows:
        assert [s for s in found if s[0] in secrets.PATTERNS] == plain_base(texts[i])
    found = dict(rows)
    assert ("signed_token", 7, 7 + len(TOKEN)) in found[6]
    assert [s for s in found[7] if s[0] == "key"] == [("key", 4, 4 + len(b64(KEY)))]
    assert ("key", 0, len(texts[8])) in found[8]
    assert [s for s in found[9] if s[0] == "key"] == [("key", 0, 2 * len(KEY))]


def test_keys_over_several_lines():
    lines = re.findall(".{1,64}", b64(KEY))
    opened = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4) + x for x in (b"none", b"none", b"")) + (1).to_bytes(4)
    opened += b"".join(len(x).to_bytes(4) + x for x in (b"made up" * 7, b"for the test" * 12))
    armour = "-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"
    for before, key, after in [
        ('{"private_key": "', "\\n".join(armour), '\\n", "id": 1}'),
        ("KEY='", "\\\\n".join(armour), "'"),
        ('key = "', '\\n" +\n    "'.join(armour), '";'),
        ("a key:\n", "\n".join(lines), "\nend\nof it"),
        ("key: |\n  ", "\r\n  ".join(lines), "\r\nother: 1"),
        ('"', "\\n".join(lines), '\\nend"'),
        ("", "\n".join(re.findall(".{1,70}", b64(opened))), "\nend"),
        ("", b64(KEY), "\n" + "A" * 64),
    ]:
        found = [(i, j) for i, k, j in secrets.find_in(before + key + after) if secrets.KINDS[k] == "key"]
        assert found == [(len(before), len(before + key))], key
    broken = "\n".join([*lines[:2], *lines[3:]])
    assert not [k for _, k, _ in secrets.find_in(broken) if secrets.KINDS[k] == "key"]


def test_empty_table(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "text string")).collect() == []
