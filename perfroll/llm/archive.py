"""Web archives (WARC): writing, an index of every record, and reading records by their byte ranges.

Each task appends its records to an archive of its own and returns their index
rows, so a task that runs again leaves a file that no index names.  Reading takes
the index of the wanted records, sorts it by place, and fetches neighbours
together.  Archives lie in any store that pyarrow can open.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from perfroll.llm.tokens import slices
from perfroll.llm.work import written
from perfroll.session import new_work_dir

#: Equal payloads from this size on are stored once.
LEAST_REVISIT_BYTES = 1000
#: Records no further apart than this are fetched together, up to so many bytes at once.
GAP_BYTES, FETCH_BYTES = 64 << 10, 8 << 20
#: Time of capture where none is known.
NO_DATE = "1970-01-01T00:00:00Z"
INDEX_SCHEMA = pa.schema(
    [("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string())]
    + [("payload_bytes", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
)


def escaped(url: str) -> str:
    """The address without characters that would end a header line."""
    return re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path in it; ``s3a`` and ``s3n`` are other names of ``s3``."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri)) if urlsplit(uri).scheme else (fs.LocalFileSystem(), uri)


def record(number: int, url: str, payload: bytes, digest: str, kept: tuple[int, str] | None) -> bytes:
    """One WARC/1.1 record as a gzip member of its own: a response, or a revisit of the ``kept`` (key, address)."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if kept else http + payload
    head = {
        "WARC-Type": "revisit" if kept else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'record:{number}')}>",
        "WARC-Date": NO_DATE,
        "WARC-Target-URI": escaped(url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if kept:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'record:{kept[0]}')}>"
        head["WARC-Refers-To-Target-URI"] = escaped(kept[1])
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, in lower case, and payload of one record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("this is no WARC record")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
    return fields, rest[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]


def write_archive(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """Writes a record for each row of ``pages`` below the shared work folder and returns their index.

    The payload is the body in UTF-8; a null body is empty, a null address too.
    Of equal payloads of at least ``LEAST_REVISIT_BYTES`` that with the largest
    key is stored, the others refer to it; repeated rows with that key are all
    stored.  A row with a null key has a record too, but no other refers to it.
    """
    text = F.coalesce(F.col(f"`{body}`").cast("string"), F.lit(""))
    rows = pages.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.coalesce(F.col(f"`{url}`").cast("string"), F.lit("")).alias("url"), text.alias("body"))
    rows = rows.withColumns({"digest": F.sha1("body"), "size": F.octet_length("body").cast("bigint")})
    large = rows.select("digest", "size", "id", "url").where(F.col("size") >= LEAST_REVISIT_BYTES)
    kept = large.groupBy("digest", "size").agg(F.max(F.struct("id", "url")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    kept = written(kept.select(F.col("digest").alias("d"), F.col("size").alias("s"), F.col("kept.id").alias("kept_id"), F.col("kept.url").alias("kept_url")), "kept-payloads")
    rows = rows.join(kept, (F.col("digest") == F.col("d")) & (F.col("size") == F.col("s")), "left").drop("d", "s")
    folder = new_work_dir(pages.sparkSession, "archive")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        store, path = open_store(file)
        out, offset = None, 0
        for batch in batches:
            for part in slices(batch, "body"):
                if out is None:
                    store.create_dir(path.rpartition("/")[0])
                    out = store.open_output_stream(path, compression=None)
                index = []
                for number, address, body, digest, size, kept_id, kept_url in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    kept = None if kept_id in (None, number) else (kept_id, kept_url)
                    data = record(number, address, body.encode(), digest, kept)
                    out.write(data)
                    index.append((number, address, "revisit" if kept else "response", kept and kept_id, digest, size, file, offset, len(data)))
                    offset += len(data)
                yield pa.RecordBatch.from_pylist([dict(zip(INDEX_SCHEMA.names, row, strict=True)) for row in index], INDEX_SCHEMA)
        if out is not None:
            out.close()

    return written(rows.select("id", "url", "body", "digest", "size", "kept_id", "kept_url").mapInArrow(write, from_arrow_schema(INDEX_SCHEMA)), "archive-index")


def fetches(places: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Ranges [first, last) of the sorted (offset, length) ``places`` that are read at once."""
    first = 0
    for i in range(1, len(places) + 1):
        if i == len(places) or places[i][0] - sum(places[i - 1]) > GAP_BYTES or sum(places[i]) - places[first][0] > FETCH_BYTES:
            yield first, i
            first = i


def read_records(index: DataFrame) -> DataFrame:
    """The rows of ``index``, which may be a selection, with ``fields`` and ``payload`` of their records.

    A revisit's payload is empty.  Each task reads stretches of archives in order.
    """
    spots = index.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets, lengths = (batch.column(c).to_pylist() for c in ("file", "offset", "length"))
            begin = 0
            while begin < batch.num_rows:
                end = begin + files[begin:].count(files[begin])
                places = list(zip(offsets[begin:end], lengths[begin:end], strict=True))
                store, path = open_store(files[begin])
                with store.open_input_file(path) as source:
                    for i, j in fetches(places):
                        start = places[i][0]
                        data = source.read_at(sum(places[j - 1]) - start, start)
                        found = [parse(data[o - start : o - start + n]) for o, n in places[i:j]]
                        fields = pa.array([list(f.items()) for f, _ in found], pa.map_(pa.string(), pa.string()))
                        part = batch.slice(begin + i, j - i)
                        yield pa.RecordBatch.from_arrays([*part.columns, fields, pa.array([p for _, p in found], pa.binary())], [*part.schema.names, "fields", "payload"])
                begin = end

    return spots.mapInArrow(read, StructType([*index.schema.fields, *StructType.fromDDL("fields map<string,string>, payload binary").fields]))
