"""Choosing the areas that together protect the most species."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cladewise.functions.lineage import all_present
from cladewise.operators.places import LAT, LON, is_placed
from cladewise.operators.records import is_absence
from cladewise.schema import LINEAGE_RANKS
from cladewise.session import fresh_work_dir

#: One-degree cells from west to east, the one that starts at 180 degrees included.
ROW = 361


def priority_areas(occurrences: DataFrame, areas: int = 50, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Up to ``areas`` one-degree cells, each with the most lineages that the ones before it lack.

    Ties go to the southernmost cell, then to the westernmost. The choice ends early once every lineage
    has a cell.

    Only the set of cells of each lineage matters, at most 65,341 numbers however many records it has.
    These sets are written once. Each step then counts, in one pass over them, the cells of the lineages
    not yet covered; a task sends one count per cell, and the driver keeps nothing but the chosen cells.

    Columns: ``step`` (from 1), ``cell_lat``, ``cell_lon``, ``new_lineages`` and ``covered_lineages``.
    """
    spark, folder = occurrences.sparkSession, fresh_work_dir(occurrences.sparkSession, "areas")
    cell = ((F.floor(LAT) + 90) * ROW + F.floor(LON) + 180).cast("int")
    placed = occurrences.filter(all_present(ranks) & is_placed(zero=False) & ~is_absence())
    placed.groupBy(*ranks).agg(F.collect_set(cell).alias("cells")).select("cells").write.parquet(folder)
    lineages = spark.read.parquet(folder)

    chosen: list[int] = []
    steps: list[tuple[int, int, int, int, int]] = []
    covered = 0
    while len(steps) < areas:
        left = lineages.filter(~F.arrays_overlap("cells", F.array(*map(F.lit, chosen)))) if chosen else lineages
        counts = left.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
        best = counts.orderBy(F.desc("n"), "cell").first()
        if best is None:
            break
        chosen.append(best["cell"])
        covered += best["n"]
        steps.append((len(chosen), best["cell"] // ROW - 90, best["cell"] % ROW - 180, best["n"], covered))
    return spark.createDataFrame(steps, "step int, cell_lat int, cell_lon int, new_lineages long, covered_lineages long")
