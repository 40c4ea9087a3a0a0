"""Salted joins: same rows as a plain join, and a hot key spread over many tasks."""

from __future__ import annotations

import contextlib

import pytest
from pyspark.sql import functions as F

from cladewise.operators.skew import hot_keys, salted_join, skew_join
from tests.rows import rows_of


@contextlib.contextmanager
def session_settings(spark, settings):
    """Apply runtime settings for one test and put the previous values back."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture()
def skewed(spark):
    # Made-up rows: one key holds a third of them; the others are spread thin.
    left = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string")))
        .alias("key"),
        F.col("id"),
    )
    right = spark.range(499).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"),
                                    F.col("id").alias("value"))
    right = right.unionByName(spark.createDataFrame([("hot", -1)], "key string, value long"))
    return left, right


def test_hot_keys_are_bounded(spark, skewed):
    left, _ = skewed
    rows = hot_keys(left, ["key"], max_share=0.01).collect()
    assert [r["key"] for r in rows] == ["hot"]
    assert rows[0]["_splits"] == 34  # ceil(10000 / 300)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_same_rows_as_plain_join(spark, skewed, how):
    left, right = skewed
    right = right.filter(F.col("key") != "k7")  # a left key with no partner
    assert rows_of(salted_join(left, right, ["key"], how, max_share=0.01)) == rows_of(
        left.join(right, ["key"], how)
    )


def test_hot_key_is_spread_over_tasks(spark, skewed):
    left, right = skewed
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        def rows_per_task(df):
            return [r["count"] for r in df.groupBy(F.spark_partition_id().alias("task")).count().collect()]

        plain = rows_per_task(left.join(right.hint("shuffle_merge"), ["key"], "inner"))
        salted = rows_per_task(salted_join(left, right.hint("shuffle_merge"), ["key"], "inner", max_share=0.01))
        assert max(plain) >= 10000  # the hot key lands in one task
        assert max(salted) < 0.6 * max(plain)
        assert sum(salted) == sum(plain)


@pytest.mark.parametrize("method", ["adaptive", "salt"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_same_rows_as_plain_join(spark, skewed, method, how):
    left, right = skewed
    right = right.filter(F.col("key") != "k7")
    got = skew_join(left, right, ["key"], how, method=method, max_share=0.01)
    assert got.columns == left.join(right, ["key"], how).columns
    assert rows_of(got) == rows_of(left.join(right, ["key"], how))


def test_adaptive_execution_splits_the_hot_key(spark, skewed):
    left, _ = skewed
    # A per-key summary built by an aggregate, so it is already partitioned by the key.
    summary = left.groupBy("key").agg(F.max("id").alias("top"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        joined = skew_join(left, summary, ["key"], "left")
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "skew=true" in plan


def test_closest_relatives_split_a_genus_holding_a_third_of_the_lineages(spark):
    from cladewise.operators.relatives import closest_relatives

    # Made-up counts: one genus path holds a third of all lineages.
    rows = [("K", "P", "C", "O", "F", "Hot", f"h{i:05d}", 1 + i % 7) for i in range(3000)]
    rows += [("K", "P", "C", "O", f"F{i % 40}", f"G{i}", f"s{i:05d}", 1 + i % 5) for i in range(6000)]
    counts = spark.createDataFrame(
        rows, "kingdom string, phylum string, class string, order string, family string, genus string, "
              "species string, sightings long"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        result = closest_relatives(counts.repartition(8))
        hot = {r["species"]: (r["relative"], r["level"]) for r in result.collect() if r["genus"] == "Hot"}
        plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The two most-sighted names of the hot genus have 7 sightings: h00006 first, h00013 second.
    assert len(hot) == 3000
    assert hot["h00006"] == ("h00013", "genus")
    assert all(answer == ("h00006", "genus") for name, answer in hot.items() if name != "h00006")
    assert "skew=true" in plan


def test_climb_splits_a_kingdom_of_single_lineage_genera(spark):
    from cladewise.operators.relatives import closest_relatives

    # Made-up counts: 1,200 single-lineage genera in one kingdom and order, thirty families.
    rows = [("K", "P", "C", "O", f"F{i % 30}", f"G{i}", f"s{i:04d}", 1 + (i * 7) % 11) for i in range(1200)]
    columns = ["kingdom", "phylum", "class", "order", "family", "genus", "species", "sightings"]
    counts = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'sightings' else 'string'}"
                                                   for c in columns))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, settings):
        result = closest_relatives(counts.repartition(8), pool="all")
        got = {r["species"]: (r["relative"], r["level"], r["relative_sightings"]) for r in result.collect()}
        plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Every lineage's best other lineage is in its own family: most sightings, then smallest name.
    by_family = {}
    for _, _, _, _, family, _, species, n in rows:
        by_family.setdefault(family, []).append((-n, species))
    want = {}
    for _, _, _, _, family, _, species, n in rows:
        best = min(c for c in by_family[family] if c[1] != species)
        want[species] = (best[1], "family", -best[0])
    assert got == want
    assert "skew=true" in plan
