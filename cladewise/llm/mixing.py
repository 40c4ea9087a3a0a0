"""Mixing of sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cladewise.llm.words import whole_text, word_count
from cladewise.session import fresh_work_dir

#: Documents of a source that one flight balances together.
FLIGHT_DOCS = 1024
#: Settled documents of a source that its landing may still change.
LANDING_DOCS = 64

UNIT = "id {id}, size long, source_size long, target double, whole long, chance double, draw double, bucket long, source_key string"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Words to take from each source, at most `most` times what it has.

    Sources in code-point order, null last, get the `weights` in turn. A source that would pass its
    limit stops there and the others share the rest by weight. All targets follow from one water
    level: the largest of (words left) / (weight left) over the sources sorted by limit per weight.

    `sizes` has a row per source: `source_key` (unique), `source` and `source_size`.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    limit = F.col("source_size") * most
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    before, everything = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = lambda total, used: F.sum(total).over(everything) - F.coalesce(F.sum(used).over(before), F.lit(0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", left("source_size", "limit") / left("weight", "weight"))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source_key", "source_size", "target")
    )


def fly(units: list[list], new: list) -> None:
    """Add a unit [chance, size, draw, ...] and move chances until at most two are fractional.

    The move keeps the sum of chances and that of chance times size. It goes one of two ways, with
    the odds that keep every chance right on average.
    """
    units.append(new)
    while len(units) > 2:
        a, b, c = (u[1] for u in units)
        step = (1, -1, 0) if a == b == c else (c - b, a - c, b - a)
        moved = [(u, s) for u, s in zip(units, step, strict=True) if s]
        up = min((1 - u[0]) / s if s > 0 else u[0] / -s for u, s in moved)
        down = min(u[0] / s if s > 0 else (1 - u[0]) / -s for u, s in moved)
        way = up if new[2] * (up + down) < down else -down
        for unit, s in moved:
            unit[0] += way * s
            if min(unit[0], 1 - unit[0]) < 1e-9:
                unit[0] = float(round(unit[0]))
        units[:] = [u for u in units if 0 < u[0] < 1]


def land(units: list[list], settled: list[list]) -> None:
    """Settle the last fractional units so that the words of the source are missed least.

    Tries each way to round them, along with changing up to two of the units `settled` last.
    """
    sizes = np.array([0] + [u[1] if u[0] == 0 else -u[1] for u in settled])
    pairs = np.where(np.eye(len(sizes), dtype=bool), np.where(sizes == 0, 0, np.inf), sizes[:, None] + sizes[None, :])
    best = None
    for picks in itertools.product((0.0, 1.0), repeat=len(units)):
        misses = np.abs(sum((p - u[0]) * u[1] for p, u in zip(picks, units, strict=True)) + pairs)
        at = np.unravel_index(misses.argmin(), misses.shape)
        if best is None or misses[at] < best[0]:
            best = (misses[at], picks, at)
    for unit, pick in zip(units, best[1], strict=True):
        unit[0] = pick
    for i in {int(i) for i in best[2]} - {0}:
        settled[i - 1][0] = 1.0 - settled[i - 1][0]


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    row_col: str | None = None,
) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target of words.

    A source that needs r times its words gives each document floor(r) whole copies and one more
    with the fraction as its chance. The cube method turns the chances into picks: within groups of
    a source's documents it moves them through the null space of two constraints, the number of
    documents and of words. What stays fractional, two documents of a group at most, meets in larger
    groups, until two documents of a source are left. Their landing may change two more. Groups and draws come from hashes of
    the id, so every rerun makes the same mix, whatever the partitioning.

    A null text has no words; a null source is a source of its own. Repeated rows are drawn alike
    but counted one by one. An empty table gives no rows. Other columns are not kept, except
    `row_col`, which can tell rows with the same id apart.

    Returns the id, `size` (words), `source_size`, `target` and `copies`, and `taken` (words).
    """
    spark, folder = docs.sparkSession, fresh_work_dir(docs.sparkSession, "mix")
    id_type = docs.schema[id_col].dataType.simpleString()
    extra = [row_col] if row_col else []
    schema = ", ".join([UNIT.format(id=id_type), *(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in extra)])
    key = F.concat(F.when(F.col("source").isNull(), "0").otherwise("1"), F.coalesce("source", F.lit("")))
    docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(whole_text(text_col)).alias("size"), *extra
    ).withColumn("source_key", key).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    sources = sizes.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # With the size, rows without an id do not all meet in one group.
    hashed = F.xxhash64(F.lit("mix"), "id", "size", *extra)
    units = (
        sizes.drop("source")
        .join(source_targets(sources, weights, most), "source_key")
        .withColumn("whole", F.floor(rate + 1e-9))
        .withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        .withColumn("draw", F.pmod(F.xxhash64(F.lit("draw"), "id"), F.lit(1 << 30)) / float(1 << 30))
    )
    groups = max(1, -(-sizes.count() // FLIGHT_DOCS))
    units = units.withColumn("bucket", F.pmod(hashed, F.lit(groups)))

    def flight(last: bool):
        def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            group, open_units, recent, columns = None, [], [], None

            def table(units: list[list]) -> pd.DataFrame:
                return pd.DataFrame([(*u[3][:5], u[0], *u[3][6:]) for u in units], columns=columns)

            def ended() -> Iterator[pd.DataFrame]:
                if last and open_units:
                    land(open_units, recent)
                if open_units or recent:
                    yield table(recent + open_units)
                open_units.clear()
                recent.clear()

            for batch in batches:
                columns = list(batch.columns)
                done = []
                for row in batch.itertuples(index=False, name=None):
                    if (row[8], row[7]) != group:
                        yield from ended()
                        group = (row[8], row[7])
                    unit = [row[5], row[1], row[6], row]
                    if 0 < unit[0] < 1:
                        held = [*open_units, unit]
                        fly(open_units, unit)
                        recent += [u for u in held if not 0 < u[0] < 1]
                        done += recent[:-LANDING_DOCS]
                        del recent[:-LANDING_DOCS]
                    else:
                        done.append(unit)
                yield table(done)
            yield from ended()

        return run

    parts = []
    while True:
        last = groups == 1
        part = f"{folder}/flight-{len(parts)}"
        order = ["source_key", "bucket", F.desc("size"), "draw", "id", *extra]
        units.select("id", "size", "source_size", "target", "whole", "chance", "draw", "bucket", "source_key", *extra).repartition(
            "source_key", "bucket"
        ).sortWithinPartitions(*order).mapInPandas(flight(last), schema).write.parquet(part)
        flown = spark.read.parquet(part)
        parts.append(flown if last else flown.filter("chance in (0, 1)"))
        if last:
            break
        groups = -(-groups // FLIGHT_DOCS)
        units = flown.filter("chance not in (0, 1)").withColumn("bucket", F.pmod("bucket", F.lit(groups)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    copies = F.col("whole") + F.col("chance").cast("long")
    return out.select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"), *extra
    )
