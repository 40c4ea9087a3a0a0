"""Species that are sighted in the same places more or less often than chance would have it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cladewise.functions.lineage import all_present
from cladewise.operators.places import LAT, LON, is_placed
from cladewise.operators.records import is_absence
from cladewise.schema import LINEAGE_RANKS
from cladewise.session import fresh_work_dir

#: Lineages of a block. A task counts two blocks against each other, in a table of this size squared.
BLOCK = 1000
#: Cells whose lineages are multiplied at once.
CELLS = 1000


def shared_cells(least: int, width: int):
    """Counts, for every pair of blocks, the cells that two lineages share, and keeps counts from ``least`` up.

    Input rows are sorted by ``a`` and ``b``, the blocks; ``left`` and ``right`` are the places in them,
    below ``width``, of the lineages seen in one cell.
    """

    def seen(places: pa.ListArray) -> np.ndarray:
        table = np.zeros((len(places), width), np.float32)
        table[np.repeat(np.arange(len(places)), places.value_lengths().to_numpy()), places.flatten().to_numpy()] = 1
        return table

    def often(blocks: tuple[int, int], shared: np.ndarray) -> pa.RecordBatch:
        i, j = np.nonzero((np.triu(shared, 1) if blocks[0] == blocks[1] else shared) >= least)
        columns = [np.full(len(i), blocks[0]), i, np.full(len(i), blocks[1]), j, shared[i, j]]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["a", "i", "b", "j", "shared_cells"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, shared = None, None
        for batch in batches:
            a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
            starts = np.flatnonzero((np.diff(a, prepend=-1) != 0) | (np.diff(b, prepend=-1) != 0))
            for start, end in zip(starts, [*starts[1:], len(a)], strict=True):
                if (a[start], b[start]) != blocks:
                    if blocks:
                        yield often(blocks, shared)
                    blocks, shared = (a[start], b[start]), np.zeros((width, width), np.float32)
                for low in range(start, end, CELLS):
                    part = batch.slice(low, min(CELLS, end - low))
                    shared += seen(part["left"]).T @ seen(part["right"])
        if blocks:
            yield often(blocks, shared)

    return count


def species_associations(occurrences: DataFrame, one_in: int = 1000, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Pairs of lineages that share at least one in ``one_in`` of all one-degree cells with a sighting.

    The pairs of a cell are never written out. Lineages seen in too few cells to reach the share are left
    out first. The others are numbered in blocks; each cell sends the numbers of every two of its blocks
    to one task, which adds up their pairs in a table of bounded size. Only pairs that reach the share
    leave it. There are at most 65,341 cells, however many the records.

    Columns: the ranks of the lineage that comes first by its names, those of the other one with the
    prefix ``other_``, ``cells``, ``other_cells``, ``shared_cells``, and ``ratio``: the shared cells
    against those expected by chance.
    """
    spark, folder = occurrences.sparkSession, fresh_work_dir(occurrences.sparkSession, "associations")
    cell = F.struct(F.floor(LAT).cast("int").alias("lat"), F.floor(LON).cast("int").alias("lon"))
    placed = occurrences.filter(all_present(ranks) & is_placed(zero=False) & ~is_absence())
    placed.groupBy(*ranks).agg(F.collect_set(cell).alias("seen")).write.parquet(f"{folder}/lineages")
    lineages = spark.read.parquet(f"{folder}/lineages").withColumn("cells", F.size("seen").cast("long"))
    total = lineages.select(F.explode("seen")).distinct().count()
    least = max(1, -(-total // one_in))

    common = lineages.filter(F.col("cells") >= least)
    blocks = max(1, -(-common.count() // BLOCK))
    in_block = Window.partitionBy("block").orderBy(*ranks)
    common.withColumn("block", F.pmod(F.xxhash64(*ranks), F.lit(blocks))).withColumn("place", F.row_number().over(in_block) - 1).write.parquet(
        f"{folder}/numbered"
    )
    numbered = spark.read.parquet(f"{folder}/numbered")
    width = (numbered.agg(F.max("place")).first()[0] or 0) + 1

    lists = numbered.select("block", "place", F.explode("seen").alias("cell")).groupBy("cell", "block").agg(F.collect_list("place").alias("places"))
    met = lists.toDF("cell", "a", "left").join(lists.toDF("cell", "b", "right"), "cell").filter("a <= b").select("a", "b", "left", "right")
    pairs = met.repartition("a", "b").sortWithinPartitions("a", "b").mapInArrow(
        shared_cells(least, width), "a long, i long, b long, j long, shared_cells long"
    )

    lineage = F.struct(*ranks, "cells")
    one = numbered.select(F.col("block").alias("a"), F.col("place").cast("long").alias("i"), lineage.alias("one"))
    two = numbered.select(F.col("block").alias("b"), F.col("place").cast("long").alias("j"), lineage.alias("two"))
    named = pairs.join(one, ["a", "i"]).join(two, ["b", "j"]).select(F.least("one", "two").alias("x"), F.greatest("one", "two").alias("y"), "shared_cells")
    return named.select(
        *[F.col("x")[r].alias(r) for r in ranks],
        *[F.col("y")[r].alias(f"other_{r}") for r in ranks],
        F.col("x.cells").alias("cells"),
        F.col("y.cells").alias("other_cells"),
        "shared_cells",
        (F.col("shared_cells") * total / (F.col("x.cells") * F.col("y.cells"))).alias("ratio"),
    )
