"""WARC archives: written with an index, read back by coalesced byte ranges."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladewise.llm.words import whole_text
from cladewise.operators.skew import skew_join

#: Smallest payload that later copies may refer to.
LEAST_SHARED = 100
#: Bytes of one archive that a task reads at most, and the gap between records it reads across.
RANGE_BYTES = 1 << 26
GAP_BYTES = 1 << 16
#: Bytes of a single read.
READ_BYTES = 1 << 23

ID = "urn:page:"
INDEX = "id string, url string, digest string, record_type string, archive string, offset long, length long"
RECORD = "id string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload string"


def stored_at(spark: SparkSession, folder: str) -> str:
    """The folder as `pyarrow` names it, on the store that Spark itself uses for it.

    A path without a scheme belongs to the session's default store, which on a cluster is seldom the
    local disk. `s3a` and `s3n` are Hadoop's names for S3.
    """
    if not re.match(r"[A-Za-z][\w+.\-]*:", folder):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", folder))


def _record(page: str | None, url: str | None, html: str, digest: str, refers_to: str | None) -> bytes:
    """One record in a gzip member of its own. A revisit keeps the HTTP header and no payload."""
    payload = html.encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if refers_to is not None else payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID}{page if page is not None else ''}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else re.sub(r"\s", "", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def _parse(member: bytes) -> tuple:
    """Id, payload size and digest, type, the id referred to, and the payload of a record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: fields[name][1 + len(ID) : -1] or None if name in fields else None
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return page("WARC-Record-ID"), size, fields["WARC-Payload-Digest"][7:], "revisit", page("WARC-Refers-To"), None
    return page("WARC-Record-ID"), len(payload), hashlib.sha256(payload).hexdigest(), "response", None, payload.decode()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for each page to WARC files in `folder`, and return their index.

    Of pages with equal payloads of at least `LEAST_SHARED` bytes, the one with the smallest id is
    a response and the others revisit it. Every task writes a file of its own; only the files of
    tasks that succeeded are in the index, so a task that runs again does no harm. `folder` is new
    and may be on any store that both Spark and `pyarrow` can write to.

    A null page is an empty payload. Rows that repeat the smallest id are responses too; a null id
    never takes part in sharing. Other columns are not kept.
    """
    html = whole_text(html_col)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    first = (
        rows.filter((F.octet_length("html") >= LEAST_SHARED) & F.col("id").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    # A payload may be shared by a large part of all pages.
    linked = skew_join(rows, first, ["digest"], "left").select(
        F.col("id").cast("string"), "url", "html", "digest", F.when(F.col("id") > F.col("first_id"), F.col("first_id").cast("string")).alias("refers_to")
    )

    place = stored_at(pages.sparkSession, folder)

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(place)
        store.create_dir(root)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                    record = _record(*row)
                    out.write(record)
                    kind = "response" if row.refers_to is None else "revisit"
                    index.append((row.id, row.url, row.digest, kind, name, offset, len(record)))
                    offset += len(record)
                yield pd.DataFrame(index, columns=["id", "url", "digest", "record_type", "archive", "offset", "length"])

    index = f"{folder}/index.parquet"
    linked.mapInPandas(write, INDEX).write.parquet(index)
    return pages.sparkSession.read.parquet(index)


def ranges(offsets: list[int], lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Slices of sorted records to read at once: no gap over `GAP_BYTES`, no read over `READ_BYTES` of several."""
    start = 0
    for i in range(1, len(offsets) + 1):
        if i == len(offsets) or offsets[i] - offsets[i - 1] - lengths[i - 1] > GAP_BYTES or offsets[i] + lengths[i] - offsets[start] > READ_BYTES:
            yield start, i
            start = i


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that `index` lists, whole or filtered, back from the archives in `folder`.

    Records are sorted by place, and neighbours are fetched with one read. Payload size and digest
    of a response are computed from the bytes read; those of a revisit are what its headers say.
    An empty index gives no rows.
    """

    place = stored_at(index.sparkSession, folder)

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(place)
        for batch in batches:
            for archive, rows in batch.groupby("archive", sort=False):
                offsets, lengths = rows["offset"].tolist(), rows["length"].tolist()
                with store.open_input_file(f"{root}/{archive}") as file:
                    for first, end in ranges(offsets, lengths):
                        data = file.read_at(offsets[end - 1] + lengths[end - 1] - offsets[first], offsets[first])
                        at = (o - offsets[first] for o in offsets[first:end])
                        records = [_parse(data[o : o + n]) for o, n in zip(at, lengths[first:end], strict=True)]
                        yield pd.DataFrame(records, columns=["id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    block = F.floor(F.col("offset") / RANGE_BYTES)
    return index.repartition("archive", block).sortWithinPartitions("archive", "offset").mapInPandas(read, RECORD)
