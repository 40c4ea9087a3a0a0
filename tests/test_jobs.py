"""File-to-file jobs: formats, round trips through every sink and reader, overwrite rules."""

from __future__ import annotations

import glob
import os

import pytest

from cladewise.operators.parse import parse_relative_lines, parse_sighting_lines
from cladewise.plans import jobs, occurrence_queries, sighting_queries
from cladewise.sources.text import read_lines
from tests.conftest import data_dir
from tests.rows import rows_of


def text_lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            out += handle.read().split("\n")[:-1]
    return out


def test_ingest_job_round_trip(spark, scratch_dir):
    data = data_dir("sf0.01")
    occurrences = os.path.join(data, "occurrences.parquet")
    sightings_out = os.path.join(scratch_dir, "sightings")
    sample_out = os.path.join(scratch_dir, "sample")
    jobs.ingest_job(spark, occurrences, sightings_out, sample_out)
    # Reading the text back through the sightings parser gives the ingest exactly.
    back = parse_sighting_lines(read_lines(spark, sightings_out))
    assert rows_of(back) == rows_of(occurrence_queries.ingest_sightings(spark, data))
    assert rows_of(parse_sighting_lines(read_lines(spark, sample_out))) == rows_of(
        occurrence_queries.sample_sightings(spark, data)
    )
    assert len(glob.glob(os.path.join(sample_out, "part-*"))) == 1
    # Ingest replaces earlier output.
    jobs.ingest_job(spark, occurrences, sightings_out)
    assert len(text_lines(sightings_out)) == occurrence_queries.ingest_sightings(spark, data).count()


def test_closest_relative_job_writes_listing_and_refuses_existing_folder(spark, scratch_dir):
    data = data_dir("sf0.01")
    source = os.path.join(scratch_dir, "lines")
    spark.read.parquet(os.path.join(data, "sighting_lines.parquet")).write.text(source)
    out = os.path.join(scratch_dir, "relatives")
    malformed = os.path.join(scratch_dir, "malformed")
    jobs.closest_relative_job(spark, source, out, malformed_out=malformed)
    written = text_lines(out)
    expected = [r["line"] for r in sighting_queries.closest_relative_text(spark, data).collect()]
    assert sorted(written) == sorted(expected)
    bad = text_lines(malformed)
    assert len(bad) == sighting_queries.malformed_sighting_lines(spark, data).count()
    with pytest.raises(Exception, match="already exists"):
        jobs.closest_relative_job(spark, source, out)


def test_listing_round_trip_keeps_every_field(spark, scratch_dir):
    data = data_dir("sf0.01")
    source = os.path.join(scratch_dir, "lines")
    spark.read.parquet(os.path.join(data, "sighting_lines.parquet")).write.text(source)
    out = os.path.join(scratch_dir, "relatives")
    jobs.closest_relative_job(spark, source, out)
    back = parse_relative_lines(read_lines(spark, out + "/"))
    relatives = sighting_queries.closest_relative(spark, data).select(
        "species", "relative", "level", "taxon", "relative_sightings"
    )
    assert rows_of(back) == rows_of(relatives)


def test_reports_job_writes_one_file_each(spark, scratch_dir):
    listing = os.path.join(scratch_dir, "listing")
    # A made-up listing with one deliberately malformed line.
    spark.createDataFrame(
        [("a1\ta2\tgenus - G1\t3",), ("p\tq\tgenus - \t1",), ("b\ta1\tfamily - Incertae sedis\t5",),
         ("i\t\t\t0",), ("broken line",)],
        "line string",
    ).repartition(3).write.text(listing)
    levels = os.path.join(scratch_dir, "levels")
    unresolved = os.path.join(scratch_dir, "none")
    jobs.reports_job(spark, listing, levels, unresolved)
    assert len(glob.glob(os.path.join(levels, "part-*"))) == 1
    assert sorted(text_lines(levels)) == ["(None,1)", "(family,1)", "(genus,2)"]
    assert text_lines(unresolved) == ["List(i, , , 0)"]


def test_pipeline_job_matches_queries(spark, scratch_dir):
    data = data_dir("sf0.01")
    out = {name: os.path.join(scratch_dir, name) for name in ("relatives", "levels", "none")}
    jobs.pipeline_job(spark, os.path.join(data, "occurrences.parquet"), out["relatives"], out["levels"],
                      out["none"])
    levels = {r["level"]: r["n_species"] for r in occurrence_queries.occurrences_to_level_counts(spark, data).collect()}
    assert sorted(text_lines(out["levels"])) == sorted(f"({k},{v})" for k, v in levels.items())
    assert len(text_lines(out["none"])) == levels.get("None", 0)
    assert len(text_lines(out["relatives"])) == sum(levels.values())


def test_command_line(spark, scratch_dir):
    from cladewise.__main__ import main

    data = data_dir("sf0.001")
    sightings = os.path.join(scratch_dir, "sightings")
    assert main(["ingest", os.path.join(data, "occurrences.parquet"), "--sightings-out", sightings]) == 0
    relatives = os.path.join(scratch_dir, "relatives")
    assert main(["relatives", sightings, relatives, "--pool", "all", "--skew", "salt"]) == 0
    assert main(["reports", relatives, os.path.join(scratch_dir, "l"), os.path.join(scratch_dir, "n")]) == 0
    assert text_lines(os.path.join(scratch_dir, "l"))


def test_streaming_command_line(spark, scratch_dir):
    from cladewise.__main__ import main
    from cladewise.schema import COUNTS_SCHEMA
    from cladewise.streaming.jobs import read_published

    data = data_dir("sf0.001")
    table = os.path.join(scratch_dir, "counts")
    args = ["stream-counts", data, table, os.path.join(scratch_dir, "cp"), "--pattern", "occurrences.parquet"]
    assert main(args) == 0
    assert main(args) == 0  # a second run finds nothing new and keeps the counts
    want = occurrence_queries.species_counts_from_occurrences(spark, data)
    assert rows_of(read_published(spark, table, COUNTS_SCHEMA)) == rows_of(want)


def test_closest_relative_job_can_fail_on_malformed_lines(spark, scratch_dir):
    source = os.path.join(scratch_dir, "lines")
    # Made-up lines; the second is deliberately malformed.
    spark.createDataFrame([("A\tP\tC\tO\tF\tG\ts",), ("A\tP\tC\tO\tF\tG",)], "line string").write.text(source)
    with pytest.raises(Exception, match="too_few_fields"):
        jobs.closest_relative_job(spark, source, os.path.join(scratch_dir, "out"), on_malformed="fail")
