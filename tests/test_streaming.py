"""Streaming jobs: files arriving over time, stops and restarts, no lost or repeated input."""

from __future__ import annotations

import os

import pytest

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cladewise.operators.counts import species_counts
from cladewise.operators.ingest import clean_sightings
from cladewise.operators.parse import parse_sighting_lines
from cladewise.operators.relatives import closest_relatives
from cladewise.operators.reports import level_counts, listing_levels
from cladewise.schema import COUNTS_SCHEMA, LEVEL_COUNTS_SCHEMA, LINEAGE_RANKS, RELATIVES_SCHEMA
from cladewise.sources.text import read_lines
from cladewise.streaming import jobs as streaming
from tests.conftest import data_dir
from tests.rows import rows_of


def split_table(source: str, folder: str, parts: int) -> list[str]:
    """Cut a Parquet table into ``parts`` files, to be dropped into a folder one by one."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def arrive(files: list[str], inbox: str, upto: int) -> None:
    """Move the first ``upto`` prepared files into the watched folder (atomic renames)."""
    for path in files[:upto]:
        target = os.path.join(inbox, os.path.basename(path))
        if not os.path.exists(target):
            os.rename(path, target)


def test_counts_survive_restarts(spark, scratch_dir):
    source = os.path.join(data_dir("sf0.01"), "occurrences.parquet")
    staging, inbox = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "inbox")
    os.makedirs(staging)
    os.makedirs(inbox)
    files = split_table(source, staging, 5)
    schema = spark.read.parquet(source).schema
    table, checkpoint = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "cp")
    ingest_out, ingest_cp = os.path.join(scratch_dir, "sightings"), os.path.join(scratch_dir, "cp-ingest")
    for upto in (2, 2, 4, 5):  # the second run finds nothing new
        arrive(files, inbox, upto)
        stream = streaming.file_stream(spark, inbox, schema, "parquet", max_files_per_trigger=1)
        streaming.start_species_counts(stream, table, checkpoint).awaitTermination()
        streaming.start_ingest(stream, ingest_out, ingest_cp).awaitTermination()
    want = species_counts(clean_sightings(spark.read.parquet(source)))
    assert rows_of(streaming.read_published(spark, table, COUNTS_SCHEMA)) == rows_of(want)
    ingested = parse_sighting_lines(read_lines(spark, ingest_out))
    assert rows_of(ingested) == rows_of(clean_sightings(spark.read.parquet(source)))


def test_relatives_follow_every_batch(spark, scratch_dir):
    source = os.path.join(data_dir("sf0.01"), "sighting_lines.parquet")
    staging, inbox = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "inbox")
    os.makedirs(staging)
    os.makedirs(inbox)
    files = split_table(source, staging, 3)
    table, checkpoint = os.path.join(scratch_dir, "relatives"), os.path.join(scratch_dir, "cp")
    for upto in (1, 3):
        arrive(files, inbox, upto)
        lines = streaming.line_stream(spark, inbox, "parquet")
        streaming.start_closest_relative(lines, table, checkpoint).awaitTermination()
        received = spark.read.parquet(*[os.path.join(inbox, os.path.basename(f)) for f in files[:upto]])
        want = closest_relatives(species_counts(parse_sighting_lines(received)))
        assert rows_of(streaming.read_published(spark, table, RELATIVES_SCHEMA)) == rows_of(want)


def test_first_reports_alert_once(spark, scratch_dir):
    source = os.path.join(data_dir("sf0.01"), "occurrences.parquet")
    staging, inbox = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "inbox")
    os.makedirs(staging)
    os.makedirs(inbox)
    files = split_table(source, staging, 4)
    table, alerts, checkpoint = (os.path.join(scratch_dir, name) for name in ("firsts", "alerts", "cp"))
    schema = spark.read.parquet(source).schema
    keys = ["countrycode", *LINEAGE_RANKS]
    for upto in (1, 3, 3, 4):
        arrive(files[::-1], inbox, upto)  # the latest records come first
        stream = streaming.file_stream(spark, inbox, schema, "parquet", max_files_per_trigger=1)
        streaming.start_country_firsts(stream, table, alerts, checkpoint).awaitTermination()
        received = spark.read.parquet(*[os.path.join(inbox, f) for f in os.listdir(inbox)])
        reports = received.filter("occurrencestatus IS DISTINCT FROM 'ABSENT'").dropna(subset=keys)
        want = reports.groupBy(*keys).agg(F.min(F.struct("lastinterpreted", "gbifid")).alias("r")).select(*keys, "r.gbifid", "r.lastinterpreted")
        found = streaming.read_published(spark, table, streaming.FIRSTS_SCHEMA).drop("first_batch")
        assert rows_of(found) == rows_of(want)
        alerted = rows_of(spark.read.parquet(alerts).select(*keys))
        assert alerted == rows_of(want.select(*keys)) and max(alerted.values()) == 1


def test_level_counts_of_listing_files(spark, scratch_dir):
    source = os.path.join(data_dir("sf0.01"), "relative_lines.parquet")
    staging, inbox = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "inbox")
    os.makedirs(staging)
    os.makedirs(inbox)
    files = split_table(source, staging, 4)
    table, checkpoint = os.path.join(scratch_dir, "levels"), os.path.join(scratch_dir, "cp")
    for upto in (3, 4):
        arrive(files, inbox, upto)
        lines = streaming.line_stream(spark, inbox, "parquet", max_files_per_trigger=2)
        streaming.start_level_counts(lines, table, checkpoint).awaitTermination()
    want = level_counts(listing_levels(spark.read.parquet(source)))
    assert rows_of(streaming.read_published(spark, table, LEVEL_COUNTS_SCHEMA)) == rows_of(want)


def test_nothing_published_yet_reads_empty(spark, scratch_dir):
    empty = streaming.read_published(spark, os.path.join(scratch_dir, "none"), LEVEL_COUNTS_SCHEMA)
    assert empty.count() == 0 and empty.columns == ["level", "n_species"]


def test_only_finished_versions_are_served(spark, scratch_dir):
    table = os.path.join(scratch_dir, "published")
    assert streaming.latest_version(spark, table) is None
    for batch in (0, 3, 12):
        streaming.publish_version(spark.createDataFrame([(batch,)], "n long"), table, batch)
    os.makedirs(os.path.join(table, "version=000000000099"))
    assert streaming.latest_version(spark, table) == os.path.join(table, "version=000000000012")


def test_a_running_job_keeps_only_the_last_versions(spark, scratch_dir):
    table = os.path.join(scratch_dir, "published")
    write = streaming._publisher(table, keep_versions=2)
    for batch in (0, 1, 1, 2, 3):
        write(spark.createDataFrame([(batch,)], "n long"), batch)
    assert sorted(os.listdir(table)) == ["version=000000000002", "version=000000000003"]


def test_a_new_checkpoint_on_a_published_table_is_refused(spark, scratch_dir):
    source, table = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "table")
    spark.createDataFrame([("a\t\t\t0",)], "line string").write.parquet(source)
    lines = streaming.line_stream(spark, source, "parquet")
    streaming.start_level_counts(lines, table, os.path.join(scratch_dir, "first")).awaitTermination()
    streaming.start_level_counts(lines, table, os.path.join(scratch_dir, "first")).awaitTermination()
    with pytest.raises(ValueError, match="another checkpoint"):
        streaming.start_level_counts(lines, table, os.path.join(scratch_dir, "second"))
