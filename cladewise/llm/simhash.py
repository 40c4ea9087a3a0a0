"""Near-duplicates by SimHash fingerprints, found with multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cladewise.llm.words import whole_text
from cladewise.operators.components import components
from cladewise.operators.skew import skew_join
from cladewise.session import fresh_work_dir

#: Shingles hashed at once, whatever the length of the text.
BLOCK = 1 << 16
#: Groups of up to so many fingerprints are compared all at once, larger ones one member at a time.
SMALL = 12


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a text: each bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    A-Z are lower-cased and words split at ASCII white space. A text shorter than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, total, BLOCK):
        part = words[start : start + BLOCK + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), seed) for run in runs], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int((2 * ones > total) @ (1 << np.arange(64, dtype=object)))


def segments(distance: int) -> list[tuple[int, int]]:
    """Bit masks of the fingerprint's two halves, each with the radius to file fingerprints in.

    Two fingerprints at most `distance` apart differ by at most half of it in one half, or by less than
    half in the other. Both are filed under every value within half of that reach, so they meet at a
    value between their own. A half has four billion values, which keeps groups small in any corpus.
    """
    reaches = [distance // 2, max(0, distance - 1) // 2]
    return [(mask, -(-reach // 2)) for mask, reach in zip([(1 << 32) - 1, (1 << 64) - (1 << 32)], reaches, strict=True)]


def ball(mask: int, radius: int) -> list[int]:
    """All changes of up to `radius` bits inside the mask."""
    bits, changes = [1 << i for i in range(64) if mask >> i & 1], {0}
    for _ in range(radius):
        changes |= {c ^ b for c in changes for b in bits}
    return sorted(changes)


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def linked(keys: np.ndarray, prints: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links that connect all fingerprints of a key as if every pair within `distance` were linked.

    `keys` are sorted. Small groups give each of their links. A larger one is walked from member to
    member, each compared only with those not yet reached, so that a group of near-equal
    fingerprints costs little more than its size.
    """
    edge = np.flatnonzero(np.diff(keys, prepend=~keys[:1], append=~keys[-1:]))
    starts, sizes = edge[:-1], np.diff(edge)
    size_at = np.repeat(sizes, sizes)
    found = []
    for gap in range(1, SMALL):
        i = np.flatnonzero((size_at[:-gap] <= SMALL) & (keys[:-gap] == keys[gap:])) if len(keys) > gap else np.array([], int)
        near = np.bitwise_count(prints[i] ^ prints[i + gap]) <= distance
        found.append(np.stack([prints[i][near], prints[i + gap][near]], axis=1))
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL], strict=True):
        left = np.unique(prints[start : start + size])
        while len(left) > 1:
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                here = queue.pop()
                near = np.bitwise_count(left ^ here) <= distance
                if near.any():
                    reached, left = left[near], left[~near]
                    found.append(np.stack([np.full(len(reached), here), reached], axis=1))
                    queue.extend(reached)
    return found


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between distinct fingerprints (`print`, a long) that join all those within `distance` bits.

    Each fingerprint is filed under every change of a segment within its radius. Where two meet, all
    64 bits are compared.
    """
    places = [
        F.struct(F.lit(i).alias("segment"), F.col("print").bitwiseAND(F.lit(signed(mask))).bitwiseXOR(F.lit(signed(change))).alias("value"))
        for i, (mask, radius) in enumerate(segments(distance))
        for change in ball(mask, radius)
    ]

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values = np.array([], np.int64), np.array([], np.uint64)
        for batch in batches:
            # Rows are sorted: hold back the last group, which the next batch may continue.
            keys = np.concatenate([keys, batch["place"].to_numpy()])
            values = np.concatenate([values, batch["print"].to_numpy().view(np.uint64)])
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield from links(keys[:last], values[:last])
            keys, values = keys[last:], values[last:]
        yield from links(keys, values)

    def links(keys: np.ndarray, values: np.ndarray) -> Iterator[pd.DataFrame]:
        if len(keys) > 1:
            pairs = np.concatenate(linked(keys, values, distance)).view(np.int64)
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (
        prints.select("print", F.explode(F.array(*places)).alias("at"))
        .select(F.xxhash64("at.segment", "at.value").alias("place"), "print")
        .repartition("place")
        .sortWithinPartitions("place")
        .mapInPandas(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most `distance` bits.

    Equal fingerprints are merged first, so copies cost nothing in the search. A null text has
    fingerprint 0, like every text without words, and is linked like any other. Each input row gives
    one row; a null id is no candidate for the smallest id of its group. An empty table gives no
    rows. Other columns are not kept.

    Returns the id, `fingerprint` (16 hex digits) and `component_id`, the smallest id in reach.
    """
    spark, folder = docs.sparkSession, fresh_work_dir(docs.sparkSession, "simhash")

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([signed(fingerprint(text, shingle)) for text in texts], dtype="int64")

    docs.select(F.col(id_col).alias("id"), simhash(whole_text(text_col)).alias("print")).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    prints.groupBy("print").agg(F.min("id").alias("least")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    found = components(near_links(distinct, distance), f"{folder}/components")
    rooted = distinct.join(found, F.col("print") == F.col("node"), "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    roots = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    # One component may hold a large part of all fingerprints.
    skew_join(rooted, roots, ["root"]).select("print", "component_id").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    return prints.join(groups, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
