"""Estimates against exact answers computed from the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cladewise.operators.counts import species_counts
from cladewise.operators.ingest import clean_sightings
from cladewise.operators.sketches import approx_distinct_lineages, heavy_lineages
from cladewise.plans.tables import load_occurrences
from cladewise.schema import LINEAGE_RANKS
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_lineage_estimates_within_five_percent(spark, folder):
    sightings = clean_sightings(load_occurrences(spark, data_dir(folder)))
    exact = {r["kingdom"]: r["n"] for r in species_counts(sightings).groupBy("kingdom").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    estimates = {r["kingdom"]: r["lineages_estimate"] for r in approx_distinct_lineages(sightings).collect()}
    assert set(estimates) == set(exact)
    for kingdom, n in exact.items():
        assert abs(estimates[kingdom] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_heavy_lineages(spark, folder):
    sightings = clean_sightings(load_occurrences(spark, data_dir(folder)))
    counts = species_counts(sightings).collect()
    total = sum(r["sightings"] for r in counts)
    share = {tuple(r[c] for c in LINEAGE_RANKS): r["sightings"] / total for r in counts}
    rows = heavy_lineages(sightings).collect()
    got = {tuple(r[c] for c in LINEAGE_RANKS): r["share_estimate"] for r in rows}
    assert len(got) == len(rows)
    for lineage, s in share.items():
        if s >= 0.01:
            assert lineage in got
        if s < 0.005:
            assert lineage not in got
    for lineage, estimate in got.items():
        assert abs(estimate - share[lineage]) <= 0.05 * share[lineage]


def test_heavy_lineages_rejects_bad_share(spark):
    df = spark.createDataFrame([("a",) * 7], ", ".join(f"{c} string" for c in ("k", "p", "c", "o", "f", "g", "s")))
    with pytest.raises(ValueError):
        heavy_lineages(df, min_share=0, ranks=df.columns)
