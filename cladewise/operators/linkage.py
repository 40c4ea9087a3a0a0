"""Records that belong together: one specimen published twice, and the field trips of an observer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cladewise.functions.lineage import all_present
from cladewise.operators.components import components
from cladewise.operators.records import RECORD_ID, is_absence
from cladewise.operators.skew import skew_join
from cladewise.schema import LINEAGE_RANKS
from cladewise.session import fresh_work_dir


def event_day() -> Column:
    """The UTC day of ``eventdate``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("eventdate") / 86_400_000_000).cast("int"))


def related_records(occurrences: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Groups of records that different datasets publish of one specimen or observation.

    Records of different datasets are linked by the same institution, catalogue number and first rank, or
    by the same observer, day and lineage. All records that share such a key are one group as soon as
    they come from two datasets, so each is linked to the smallest id among them and no pairs are made.
    Groups that share a record are joined.

    Columns: the record id, ``group_id`` (the smallest id of the group), ``records`` and ``datasets``.
    """
    spark, folder = occurrences.sparkSession, fresh_work_dir(occurrences.sparkSession, "related_records")
    filled = lambda name: F.when(F.col(name) != "", F.col(name))
    specimen = F.array(filled("institutioncode"), filled("catalognumber"), F.col(ranks[0]))
    sighting = F.array(filled("recordedby"), event_day().cast("string"), *[F.col(r) for r in ranks])
    whole = lambda key: F.when(~F.exists(key, lambda part: part.isNull()), key)
    records = occurrences.filter(~is_absence()).select(RECORD_ID, "datasetkey", F.array_compact(F.array(whole(specimen), whole(sighting))).alias("keys"))
    records.distinct().select(RECORD_ID, "datasetkey", F.explode("keys").alias("key")).write.parquet(f"{folder}/keys")
    keyed = spark.read.parquet(f"{folder}/keys")
    shared = (
        keyed.groupBy("key")
        .agg(F.min(RECORD_ID).alias("first"), F.min("datasetkey").alias("_a"), F.max("datasetkey").alias("_b"))
        .filter("_a != _b")
        .select("key", "first")
    )
    skew_join(keyed, shared, ["key"]).select(RECORD_ID, "datasetkey", "first").write.parquet(f"{folder}/linked")
    linked = spark.read.parquet(f"{folder}/linked")
    groups = components(linked.select(F.col(RECORD_ID).alias("a"), F.col("first").alias("b")), f"{folder}/groups")
    members = linked.select(RECORD_ID, "datasetkey").distinct().join(groups.withColumnsRenamed({"node": RECORD_ID, "root": "group_id"}), RECORD_ID)
    # Counted per dataset first, so that a large group meets in few rows.
    sizes = members.groupBy("group_id", "datasetkey").agg(F.count(F.lit(1)).alias("n")).groupBy("group_id")
    sizes = sizes.agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("datasets"))
    return skew_join(members.select(RECORD_ID, "group_id"), sizes, ["group_id"]).select(RECORD_ID, "group_id", "records", "datasets")


def observer_trips(occurrences: DataFrame, gap_days: int = 3, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """The field trips of each observer: days with records, each at most ``gap_days`` after the one before.

    Records shrink to one row per observer, day and lineage before days are put in order, so an observer
    with very many records has as many rows there as days. Absences count as visits, but their lineages not as seen.

    Columns: ``recordedby``, ``first_day``, ``last_day``, ``days``, ``records`` and ``lineages``.
    """
    seen = F.when(all_present(ranks) & ~is_absence(), F.struct(*ranks)).alias("lineage")
    used = occurrences.filter(all_present(["recordedby", "eventdate"])).select(RECORD_ID, "recordedby", event_day().alias("day"), seen)
    daily = used.distinct().groupBy("recordedby", "day", "lineage").agg(F.count(F.lit(1)).alias("n"))
    days = daily.groupBy("recordedby", "day").agg(F.sum("n").alias("n"))
    in_order = Window.partitionBy("recordedby").orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(in_order)) > gap_days, F.lit(True))
    trips = days.withColumn("_start", F.when(starts, F.col("day"))).withColumn("first_day", F.last("_start", ignorenulls=True).over(in_order))
    visits = trips.groupBy("recordedby", "first_day").agg(F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"), F.sum("n").alias("records"))
    sighted = skew_join(daily.filter("lineage IS NOT NULL"), trips.select("recordedby", "day", "first_day"), ["recordedby", "day"])
    lineages = sighted.select("recordedby", "first_day", "lineage").distinct().groupBy("recordedby", "first_day").agg(F.count(F.lit(1)).alias("lineages"))
    return visits.join(lineages, ["recordedby", "first_day"], "left").select(
        "recordedby", "first_day", "last_day", "days", "records", F.coalesce("lineages", F.lit(0)).cast("bigint").alias("lineages")
    )
