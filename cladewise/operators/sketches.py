"""Estimates over whole occurrence archives, each in one pass over the records.

Distinct lineages per kingdom come from HyperLogLog sketches, so the
shuffle carries fixed-size sketches rather than lineage names. Heavy
lineages need the names of the few that qualify, so they come from
per-lineage counts that combine inside every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cladewise.functions.lineage import all_present
from cladewise.operators.records import is_absence
from cladewise.schema import LINEAGE_RANKS

# Base-two logarithm of the number of registers in a distinct-count sketch:
# about 0.8% standard error, so the 5% error bound holds with a wide margin.
DEFAULT_LG_K = 14


def approx_distinct_lineages(
    sightings: DataFrame,
    ranks: Sequence[str] = LINEAGE_RANKS,
    lg_k: int = DEFAULT_LG_K,
) -> DataFrame:
    """Estimated distinct lineages per root taxon (kingdom), from HyperLogLog sketches.

    Each task folds its rows into one fixed-size sketch per kingdom, so the
    shuffle carries sketches, not names. Repeated rows do not change the
    estimate.
    """
    root = ranks[0]
    return sightings.groupBy(root).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*[F.col(r) for r in ranks]), F.lit(lg_k)))
        .cast("double")
        .alias("lineages_estimate")
    )


def heavy_lineages(
    sightings: DataFrame,
    min_share: float = 0.01,
    ranks: Sequence[str] = LINEAGE_RANKS,
) -> DataFrame:
    """Lineages holding at least ``min_share`` of all sightings, with their share.

    One pass over the sightings: a partial-then-final count per lineage (a
    lineage holding a third of the rows is one row per task before the
    shuffle), and the total as a scalar subquery over the same counts, whose
    shuffle adaptive execution reuses instead of rescanning the records. The
    shares are exact; at most ``1 / min_share`` lineages can qualify.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    counts = sightings.groupBy(*ranks).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.select(*ranks, (F.col("_n") / total).alias("share_estimate")).filter(
        F.col("share_estimate") >= min_share
    )


def country_overlap(occurrences: DataFrame, country: str = "countrycode", ranks: Sequence[str] = LINEAGE_RANKS, log_size: int = 16) -> DataFrame:
    """How many lineages every two countries share, estimated from one sketch per country.

    A sketch keeps at most ``2 ** log_size`` hashes, half a megabyte, and is exact up to that many
    lineages. Beyond, estimates are off by about ``2 ** (-log_size / 2)`` of the combined number (0.4%).
    Only the sketches are paired, and there are as many as country codes.

    Columns: ``country_a``, ``country_b``, ``shared``, ``combined`` and ``similarity``.
    """
    seen = occurrences.filter(all_present([country, *ranks]) & ~is_absence())
    lists = seen.groupBy(country).agg(F.theta_sketch_agg(F.xxhash64(*ranks), log_size).alias("list"))
    a, b = lists.toDF("country_a", "list_a"), lists.toDF("country_b", "list_b")
    # Two-letter codes: 676 sketches at most.
    pairs = a.join(F.broadcast(b), F.col("country_a") < F.col("country_b"))
    return pairs.select(
        "country_a",
        "country_b",
        F.theta_sketch_estimate(F.theta_intersection("list_a", "list_b")).alias("shared"),
        F.theta_sketch_estimate(F.theta_union("list_a", "list_b", log_size)).alias("combined"),
    ).withColumn("similarity", F.col("shared") / F.col("combined"))
