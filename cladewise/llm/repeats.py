"""Removal of long passages that occur more than once in a collection, by prefix-free parsing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cladewise.llm.words import free_memory, whole_text
from cladewise.session import fresh_work_dir, session_settings

#: Bytes of a passage that the trigger of a phrase is chosen from.
REACH = 192
#: Bits for the place of a passage in its phrase, which has at most `REACH` of them.
PLACE_BITS = 8
#: Bytes that the rolling hash covers.
GRAM = 8
#: Shuffled files go as soon as the table that they were made for is written.
TIDY = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
#: Rows of results, and bytes of remaining text, after which a task hands them on.
OUT_ROWS, OUT_BYTES = 1 << 17, 1 << 22

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def phrases(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigger, first start and last start of every phrase of a text.

    The trigger of a passage of `length` bytes is the place in its first `REACH` bytes where the
    rolling hash is least, the first one if there are several. It depends on the passage alone, so
    equal passages have it at the same place. All neighbouring passages with one trigger make a phrase.
    """
    starts = len(data) - length + 1
    if starts <= 0:
        return (np.array([], np.int64),) * 3
    grams = np.ndarray(starts + REACH - 1, "<u8", data, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach < REACH:
        step = min(reach, REACH - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    trigger = (least[:starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(trigger, prepend=-1))
    return trigger[first], first, np.append(first[1:], starts) - 1


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open spans as maximal runs."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], end))
        else:
            runs.append((start, end))
    return runs


def digests(parts: Iterable[bytes]) -> np.ndarray:
    """The 128-bit hash of each part, as two longs."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, parts)), "<i8").reshape(-1, 2)


class Columns:
    """Rows of several texts gathered into one batch of results: id and text hash, then arrays."""

    def __init__(self, names: list[str]):
        self.names, self.parts, self.rows = names, [], 0

    def add(self, doc: object, part: int, *arrays: np.ndarray) -> None:
        self.parts.append((doc, part, arrays))
        self.rows += len(arrays[0])

    def taken(self) -> pd.DataFrame:
        """The batch so far; the next one starts empty."""
        counts = [len(arrays[0]) for _, _, arrays in self.parts]
        heads = {name: pd.Series([p[i] for p in self.parts]).repeat(counts).reset_index(drop=True) for i, name in enumerate(self.names[:2])}
        tails = {name: np.concatenate([p[2][i] for p in self.parts] or [[]]) for i, name in enumerate(self.names[2:])}
        self.parts, self.rows = [], 0
        return pd.DataFrame(heads | tails)


@F.pandas_udf(T.BinaryType())
def squeezed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The text's UTF-8 bytes, compressed for the shuffle."""
    for texts in batches:
        yield texts.map(lambda text: zstandard.compress(text.encode(), 3))
    free_memory()


def cut_passages(batches: Iterable[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Each text without its repeated passages, whose `first` and `last` starts are arrays or null."""
    for batch in batches:
        out, size = [], 0
        for doc, content, first, last in batch[["id", "bytes", "first", "last"]].itertuples(index=False, name=None):
            data = zstandard.decompress(content)
            runs = [] if first is None else merged(zip(first.tolist(), (last + length).tolist(), strict=True))
            edges = [0, *(edge for run in runs for edge in run), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append((doc, len(data), [{"start": a, "end": b} for a, b in runs], kept))
            size += len(kept)
            if size >= OUT_BYTES:
                yield pd.DataFrame(out, columns=["id", "n_bytes", "spans", "kept"])
                out, size = [], 0
        yield pd.DataFrame(out, columns=["id", "n_bytes", "spans", "kept"])
    free_memory()


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte that lies in a passage of `length` bytes which also starts anywhere else.

    Every text is parsed into phrases at the triggers of a rolling hash. The distinct phrases are
    the dictionary. The part behind the trigger that all passages of a phrase share tells which
    phrases can hold equal passages at all:

    - a part that occurs once: none of the phrase's passages repeats;
    - a whole phrase that occurs twice or more: all of its passages do;
    - a shared part in different phrases: their passages are compared one by one, each distinct
      phrase once.

    Only this last group, the edges of repeated passages, is treated byte by byte. Equality of
    passages is taken from 128-bit hashes. Overlapping passages count, also within one text, and
    all are judged on the input. Passages never cross texts.

    A null text counts as empty. Repeated rows repeat each other's passages. A null id is an id like
    any other. An empty table gives no rows. Other columns are not kept.

    Returns a row per input row: the id, `n_bytes`, `spans` (removed runs, end excluded) and `kept`
    (the remaining bytes).
    """
    if length < REACH + GRAM:
        raise ValueError(f"length must be at least {REACH + GRAM}")
    spark, folder = docs.sparkSession, fresh_work_dir(docs.sparkSession, "repeats")
    kind = docs.schema[id_col].dataType.simpleString()
    text = whole_text(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("part"), text.alias("text"))

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = Columns(["id", "part", "first", "last", "shared", "h1", "h2"])
            for doc, part, content in batch.itertuples(index=False, name=None):
                data = content.encode()
                trigger, first, last = phrases(data, length)
                if len(trigger):
                    shared = [xxhash.xxh3_64_intdigest(data[t : t + length - REACH + 1]) for t in trigger.tolist()]
                    whole = digests(data[a : b + length] for a, b in zip(first.tolist(), last.tolist(), strict=True))
                    out.add(doc, part, first, last, np.array(shared, np.uint64).view(np.int64), whole[:, 0], whole[:, 1])
                if out.rows >= OUT_ROWS:
                    yield out.taken()
            yield out.taken()
        free_memory()

    rows.mapInPandas(parse, f"id {kind}, part long, first long, last long, shared long, h1 long, h2 long").write.parquet(f"{folder}/parse")
    parsed = spark.read.parquet(f"{folder}/parse")
    place = F.xxhash64("id", "part", "first")
    dictionary = (
        parsed.groupBy("h1", "h2")
        .agg(F.count("*").alias("times"), F.min("shared").alias("shared"), F.min(place).alias("sample"))
        .withColumn("phrases", F.count("*").over(Window.partitionBy("shared")))
        .filter("times > 1 or phrases > 1")
        .select(F.struct("h1", "h2").alias("phrase"), "times", "phrases", "sample")
    )
    found = parsed.join(dictionary, F.struct("h1", "h2") == F.col("phrase")).select(
        "id",
        "part",
        "first",
        "last",
        (F.col("times") > 1).alias("repeats"),
        ((F.col("phrases") > 1) & (place == F.col("sample"))).alias("compare"),
    )
    with session_settings(spark, TIDY):
        found.filter("repeats or compare").withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    packed = rows.select("id", "part", squeezed("text").alias("bytes"))

    def with_spans(spans: DataFrame, how: str) -> DataFrame:
        """The texts with their spans as arrays of numbers, which take a tenth of the memory of structs in Python."""
        listed = spans.groupBy(F.col("id").alias("of"), F.col("part").alias("of_part")).agg(F.collect_set(F.struct("first", "last", "number")).alias("spans"))
        return packed.join(listed, F.col("id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")), how).select("id", "bytes", "spans.first", "spans.last", "spans.number")

    def hash_passages(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each passage as its phrase's number and its place there in one long, with its hash."""

        def table(places: list[np.ndarray], hashes: list[np.ndarray]) -> pd.DataFrame:
            h1, h2 = np.concatenate(hashes).T
            return pd.DataFrame({"place": np.concatenate(places), "h1": h1, "h2": h2})

        for batch in batches:
            places, hashes, rows = [], [], 0
            for _, content, *spans in batch.itertuples(index=False, name=None):
                data = zstandard.decompress(content)
                for a, b, number in zip(*(part.tolist() for part in spans), strict=True):
                    places.append((number << PLACE_BITS) + np.arange(b - a + 1))
                    hashes.append(digests(data[p : p + length] for p in range(a, b + 1)))
                    rows += b - a + 1
                if rows >= OUT_ROWS:
                    yield table(places, hashes)
                    places, hashes, rows = [], [], 0
            if rows:
                yield table(places, hashes)
        free_memory()

    starts = with_spans(found.filter("compare"), "inner").mapInPandas(hash_passages, "place long, h1 long, h2 long")
    repeated = starts.withColumn("times", F.count("*").over(Window.partitionBy("h1", "h2"))).filter("times > 1")
    at = F.col("first") + F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    single = (
        repeated.select("place", F.shiftright("place", PLACE_BITS).alias("number"))
        .join(found.filter("compare"), "number")
        .select("id", "part", at.alias("first"), at.alias("last"), "number")
    )
    with session_settings(spark, TIDY):
        single.write.parquet(f"{folder}/single")
    single = spark.read.parquet(f"{folder}/single")
    whole = found.filter("repeats").select("id", "part", "first", "last", "number")

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("spans", SPANS), T.StructField("kept", T.BinaryType())])
    return with_spans(whole.unionAll(single), "left").mapInPandas(lambda batches: cut_passages(batches, length), schema).withColumnRenamed("id", id_col)
