"""Archives: what is written comes back, and other readers could follow it."""

import gzip
import hashlib

from pyspark.sql import functions as F

from perfroll.llm import archive


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(archive, "GAP_BYTES", 100)
    monkeypatch.setattr(archive, "FETCH_BYTES", 2000)
    long = "é" * 600
    pages = [(i, f"http://a.test/{i}\r\nx: y z", f"<p>{i}</p>\r\n\r\n" * (i % 5)) for i in range(60)]
    pages += [(60, None, None), (61, "u", long), (62, "u", long), (63, "u", "é" * 499), (64, "v", "é" * 499), (65, "w", "big " * 100_000), (62, "u", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("ID", F.lit(1)).repartition(3)
    index = archive.write_archive(table)
    rows = archive.read_records(index).collect()
    assert sorted(r.id for r in rows) == sorted(p[0] for p in pages)
    bodies = {i: (h or "").encode() for i, _, h in pages}
    for r in rows:
        assert (r.record_type, r.refers_to) == (("revisit", 62) if r.id == 61 else ("response", None))
        assert bytes(r.payload) == (b"" if r.id == 61 else bodies[r.id])
        assert (r.payload_bytes, r.payload_digest) == (len(bodies[r.id]), hashlib.sha1(bodies[r.id]).hexdigest())
        assert r.fields["warc-type"] == r.record_type and "x" not in r.fields
    assert [r.id for r in archive.read_records(index.where("id = 65")).collect()] == [65]

    for file in {r.file for r in rows}:
        store, path = archive.open_store(file)
        data = gzip.decompress(store.open_input_stream(path, compression=None).read())
        assert data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        assert data.count(b"WARC-Record-ID: ") == sum(r.file == file for r in rows)


def test_empty_table(spark):
    index = archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"))
    assert archive.read_records(index).count() == 0


def test_neighbours_are_read_together():
    places = [(0, 10), (10, 10), (archive.GAP_BYTES + 30, 5), (archive.GAP_BYTES + 35, archive.FETCH_BYTES), (archive.FETCH_BYTES * 3, 1)]
    assert list(archive.fetches(places)) == [(0, 2), (2, 3), (3, 4), (4, 5)]


def test_rows_without_a_key(spark):
    long = "x" * archive.LEAST_REVISIT_BYTES
    pages = spark.createDataFrame([(None, "a", long), (1, "b", long), (None, "c", "short"), (None, "d", 2 * long), (None, "e", 2 * long)], "page_id long, url string, html string")
    found = {r.url: (r.record_type, r.refers_to, len(r.payload)) for r in archive.read_records(archive.write_archive(pages)).collect()}
    size = len(long)
    assert found == {"a": ("revisit", 1, 0), "b": ("response", None, size), "c": ("response", None, 5), "d": ("response", None, 2 * size), "e": ("response", None, 2 * size)}
