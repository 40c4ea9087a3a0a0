"""Continuous versions of the jobs, with Structured Streaming.

Files arriving in a folder are read as a stream with a fixed schema. Every
job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off without losing or repeating input:

* ingest appends each micro-batch's sightings as text through Spark's file
  sink, whose commit log makes the output exactly-once;
* the counting jobs keep their counts in Spark's state store (one entry per
  lineage or level, whatever the number of records) and, after every
  micro-batch, publish the complete table as a new version folder. A
  micro-batch replayed after a failure rewrites the same version, so
  publishing is idempotent, and readers always see a complete version;
* the closest-relative job recomputes the relatives from the current counts
  after each micro-batch, because one new sighting can change other
  lineages' answers, and publishes them the same way.

No watermark is set: a late record (an earlier ``lastinterpreted`` than the
records before it) still counts, and the state never needs to expire because
it holds one row per lineage, not per record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cladewise.functions.lineage import all_present
from cladewise.functions.lines import format_sighting_line
from cladewise.operators.counts import species_counts
from cladewise.operators.ingest import clean_sightings
from cladewise.operators.parse import count_sighting_lines, malformed_sighting_lines, parse_sighting_lines
from cladewise.operators.records import is_absence
from cladewise.operators.relatives import closest_relatives
from cladewise.operators.reports import level_counts, listing_levels
from cladewise.plans.tables import OCCURRENCES, RELATIVE_LINES, SIGHTING_LINES, table_path
from cladewise.schema import (
    COUNTS_SCHEMA,
    LEVEL_COUNTS_SCHEMA,
    LINEAGE_RANKS,
    RELATIVES_SCHEMA,
)
from cladewise.session import fresh_work_dir
from cladewise.sources.text import LINE, reject_separators

VERSION_PREFIX = "version="
# Versions of a published table that a running job leaves in place for readers.
KEEP_VERSIONS = 10
FIRSTS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("countrycode", *LINEAGE_RANKS)])
FIRSTS_SCHEMA = FIRSTS_SCHEMA.add("gbifid", T.LongType()).add("lastinterpreted", T.TimestampType())
LINE_SCHEMA = T.StructType([T.StructField(LINE, T.StringType(), True)])


# --------------------------------------------------------------------------
# Sources


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    fmt: str = "parquet",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files arriving in ``folder`` (optionally only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def line_stream(
    spark: SparkSession,
    folder: str,
    fmt: str = "text",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines of text files (or of Parquet files with a ``line`` column) arriving in a folder."""
    if fmt == "text":
        stream = file_stream(spark, folder, T.StructType([T.StructField("value", T.StringType())]),
                             "text", file_pattern, max_files_per_trigger)
        return stream.withColumnRenamed("value", LINE)
    return file_stream(spark, folder, LINE_SCHEMA, fmt, file_pattern, max_files_per_trigger).select(LINE)


# --------------------------------------------------------------------------
# Publishing complete tables as versions


def version_path(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, f"{VERSION_PREFIX}{batch_id:012d}")


def publish_version(table: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one complete version of a table; replaying a batch rewrites the same version."""
    table.write.mode("overwrite").parquet(version_path(table_dir, batch_id))


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    """Path of the newest complete version of a published table, or None. ``before`` leaves out that batch and later ones.

    Lists the table folder through Hadoop's file system API, so it works on
    any storage the cluster reads (HDFS, S3, GCS, local). A version counts
    once its ``_SUCCESS`` marker exists; the zero-padded batch ids make the
    newest version the largest name.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        earlier = before is None or name < os.path.basename(version_path(table_dir, before))
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and earlier:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(name)
    return os.path.join(table_dir, max(done)) if done else None


def read_published(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of a published table (empty before the first batch)."""
    latest = latest_version(spark, table_dir)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(latest)


def _publisher(table_dir: str, transform=None, keep_versions: int = KEEP_VERSIONS):
    """A batch writer that publishes versions and removes its own older ones beyond ``keep_versions``."""
    published: list[int] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if transform is None:
            publish_version(batch, table_dir, batch_id)
        else:
            batch.persist()
            try:
                publish_version(transform(batch), table_dir, batch_id)
            finally:
                batch.unpersist()
        if batch_id not in published:
            published.append(batch_id)
        while len(published) > keep_versions:
            _remove_version(batch.sparkSession, table_dir, published.pop(0))

    return write_batch


def _remove_version(spark: SparkSession, table_dir: str, batch_id: int) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(version_path(table_dir, batch_id))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _check_table(spark: SparkSession, table_dir: str, checkpoint_dir: str) -> None:
    """Refuse a new checkpoint on a table that has versions: its batches would count from zero again."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint_dir, "offsets")
    started = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    if not started and latest_version(spark, table_dir):
        raise ValueError(f"{table_dir} already has versions from another checkpoint; use that one or a new table folder")


def _start(writer, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# --------------------------------------------------------------------------
# Jobs


def start_ingest(
    occurrences: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each micro-batch's sightings to ``output_dir`` as tab-separated lines."""
    lines = reject_separators(clean_sightings(occurrences), LINEAGE_RANKS).select(format_sighting_line(LINEAGE_RANKS).alias(LINE))
    return _start(lines.writeStream.format("text").outputMode("append").option("path", output_dir),
                  checkpoint_dir, trigger)


def start_species_counts(
    occurrences: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep per-lineage sighting counts in state; publish the whole table after each batch."""
    _check_table(occurrences.sparkSession, table_dir, checkpoint_dir)
    counts = species_counts(clean_sightings(occurrences))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_publisher(table_dir))
    return _start(writer, checkpoint_dir, trigger)


def start_closest_relative(
    lines: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    pool: str = "congeneric",
) -> StreamingQuery:
    """Keep per-lineage counts of the sightings lines; republish all relatives after each batch."""
    _check_table(lines.sparkSession, table_dir, checkpoint_dir)
    counts = count_sighting_lines(lines)
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        _publisher(table_dir, lambda batch: closest_relatives(batch, pool=pool))
    )
    return _start(writer, checkpoint_dir, trigger)


def start_quarantine(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the malformed sightings lines, with their reasons, to a Parquet folder."""
    bad = malformed_sighting_lines(lines)
    return _start(bad.writeStream.format("parquet").outputMode("append").option("path", output_dir),
                  checkpoint_dir, trigger)


def start_level_counts(
    listing: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the level counts of a relatives listing current; publish them after each batch."""
    _check_table(listing.sparkSession, table_dir, checkpoint_dir)
    counts = level_counts(listing_levels(listing))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_publisher(table_dir))
    return _start(writer, checkpoint_dir, trigger)


def start_country_firsts(
    occurrences: DataFrame,
    table_dir: str,
    alerts_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Alert once when a lineage is first reported from a country, and keep the table of first reports.

    The first report is the one interpreted earliest, then the one with the smallest id. Each batch
    shrinks to one row per country and lineage, joins the table of the batch before, and is published as
    the next version. ``first_batch`` tells in which batch a pair arrived, so the alerts of a batch are
    the rows of its own version with its number. They go to ``batch=<number>`` under ``alerts_dir``.
    A late record can replace a first report but never alerts again. A batch run twice starts
    from the same earlier version and writes the same files.
    """
    spark = occurrences.sparkSession
    _check_table(spark, table_dir, checkpoint_dir)
    keys, report = ["countrycode", *LINEAGE_RANKS], ["lastinterpreted", "gbifid"]
    reports = occurrences.filter(all_present(keys) & ~is_absence()).select(*keys, F.struct(*report).alias("report"))
    publish = _publisher(table_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        found = batch.withColumn("first_batch", F.lit(batch_id).cast("bigint"))
        if earlier := latest_version(session, table_dir, before=batch_id):
            known = session.read.parquet(earlier).select(*keys, F.struct(*report).alias("report"), "first_batch")
            found = found.unionByName(known)
        firsts = found.groupBy(*keys).agg(F.min("report").alias("report"), F.min("first_batch").alias("first_batch"))
        publish(firsts.select(*keys, "report.gbifid", "report.lastinterpreted", "first_batch"), batch_id)
        alerts = session.read.parquet(version_path(table_dir, batch_id)).filter(F.col("first_batch") == batch_id).drop("first_batch")
        alerts.write.mode("overwrite").parquet(os.path.join(alerts_dir, f"batch={batch_id}"))

    return _start(reports.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint_dir, trigger)


# --------------------------------------------------------------------------
# Queries over a data folder: run each job over every file present, then
# return the published result.


def _occurrence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = spark.read.parquet(table_path(data_dir, OCCURRENCES)).schema
    return file_stream(spark, data_dir, schema, "parquet", f"{OCCURRENCES}.parquet")


def _await(*running: StreamingQuery) -> None:
    for query in running:
        query.awaitTermination()


def stream_ingest_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest as a continuous job; returns the sightings appended so far, as seven ranks."""
    work = fresh_work_dir(spark, "stream_ingest_sightings")
    output = os.path.join(work, "sightings")
    _await(start_ingest(_occurrence_stream(spark, data_dir), output, os.path.join(work, "checkpoint")))
    lines = spark.read.text(output).withColumnRenamed("value", LINE)
    return parse_sighting_lines(lines, empty_species=True)


def stream_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-lineage counts kept current while occurrence files arrive; returns the published table."""
    work = fresh_work_dir(spark, "stream_species_counts")
    table = os.path.join(work, "counts")
    _await(start_species_counts(_occurrence_stream(spark, data_dir), table, os.path.join(work, "checkpoint")))
    return read_published(spark, table, COUNTS_SCHEMA)


def stream_closest_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relatives kept current as sightings lines arrive; returns the published table."""
    work = fresh_work_dir(spark, "stream_closest_relative")
    table = os.path.join(work, "relatives")
    lines = line_stream(spark, data_dir, "parquet", f"{SIGHTING_LINES}.parquet")
    _await(
        start_closest_relative(lines, table, os.path.join(work, "checkpoint")),
        start_quarantine(lines, os.path.join(work, "malformed"), os.path.join(work, "checkpoint-malformed")),
    )
    return read_published(spark, table, RELATIVES_SCHEMA)


def stream_country_firsts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First report of every lineage from every country, kept current while records arrive."""
    work = fresh_work_dir(spark, "stream_country_firsts")
    table = os.path.join(work, "firsts")
    _await(start_country_firsts(_occurrence_stream(spark, data_dir), table, os.path.join(work, "alerts"), os.path.join(work, "checkpoint")))
    return read_published(spark, table, FIRSTS_SCHEMA).select(FIRSTS_SCHEMA.names)


STREAM_COUNTRY_FIRSTS_SQL = """
SELECT countrycode, kingdom, phylum, "class", "order", family, genus, species, gbifid, lastinterpreted
FROM (SELECT DISTINCT countrycode, kingdom, phylum, "class", "order", family, genus, species, gbifid, lastinterpreted
      FROM occurrences WHERE occurrencestatus IS DISTINCT FROM 'ABSENT') AS reports
WHERE countrycode IS NOT NULL AND kingdom IS NOT NULL AND phylum IS NOT NULL AND "class" IS NOT NULL
  AND "order" IS NOT NULL AND family IS NOT NULL AND genus IS NOT NULL AND species IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY countrycode, kingdom, phylum, "class", "order", family, genus, species
                           ORDER BY lastinterpreted, gbifid) = 1
"""


def stream_relative_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts of a relatives listing kept current as listing files arrive."""
    work = fresh_work_dir(spark, "stream_relative_reports")
    table = os.path.join(work, "level_counts")
    listing = line_stream(spark, data_dir, "parquet", f"{RELATIVE_LINES}.parquet")
    _await(start_level_counts(listing, table, os.path.join(work, "checkpoint")))
    return read_published(spark, table, LEVEL_COUNTS_SCHEMA)
