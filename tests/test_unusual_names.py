"""Names and counts that are easy to lose: tabs, line breaks, empty species, zero counts, odd paths."""

from __future__ import annotations

import os

import pytest

from cladewise.operators.ingest import sample_first_files
from cladewise.operators.parse import count_sighting_lines, parse_sighting_lines
from cladewise.operators.relatives import closest_relatives
from cladewise.plans import jobs
from cladewise.schema import LINEAGE_RANKS
from cladewise.sources import read_lines

NAMES = ", ".join(f"`{r}` string" for r in LINEAGE_RANKS)


def records(spark, species):
    return spark.createDataFrame([("K", "P", "C", "O", "F", "G", s) for s in species], NAMES)


@pytest.mark.parametrize("name", ["a\tb", "a\nb", "a\rb"])
def test_a_separator_inside_a_name_stops_every_text_job(spark, scratch_dir, name):
    # Made-up names that text lines cannot hold.
    source = os.path.join(scratch_dir, "in")
    records(spark, ["x", name]).write.parquet(source)
    out = lambda part: os.path.join(scratch_dir, part)
    with pytest.raises(Exception, match="tab or line break"):
        jobs.ingest_job(spark, source, out("sightings"))
    with pytest.raises(Exception, match="tab or line break"):
        jobs.pipeline_job(spark, source, out("relatives"), out("levels"), out("none"))


def test_an_empty_species_survives_the_text(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    records(spark, ["x", ""]).write.parquet(source)
    jobs.ingest_job(spark, source, out)
    assert {r["species"] for r in parse_sighting_lines(read_lines(spark, out), empty_species=True).collect()} == {"x", ""}


def test_counting_lines_equals_counting_their_lineages(spark):
    lines = ["a\tb\tc\td\te\tf\tg"] * 3 + ["a\tb\tc\td\te\t\tg", "", "a\tb", "a\tb\tc\td\te\tf\t", "a\tb\tc\td\te\tf\tg\th"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {tuple(r) for r in count_sighting_lines(df).collect()}
    assert got == {("a", "b", "c", "d", "e", "f", "g", 3), ("a", "b", "c", "d", "e", "", "g", 1)}


def test_a_lineage_without_sightings_keeps_its_place(spark):
    counts = spark.createDataFrame([("K", "P", "C", "O", "F", "G", "x", 5), ("K", "P", "C", "O", "F", "G", "y", 0)], f"{NAMES}, sightings long")
    got = {r["species"]: (r["relative"], r["relative_sightings"]) for r in closest_relatives(counts).collect()}
    assert got == {"x": ("y", 0), "y": ("x", 5)}


def test_the_sample_reads_encoded_paths_and_folder_columns(spark, scratch_dir):
    source = os.path.join(scratch_dir, "with space")
    records(spark, ["x", "y"]).unionAll(records(spark, ["z"]).replace("K", "L m")).write.partitionBy("kingdom").parquet(source)
    assert {(r["kingdom"], r["species"]) for r in sample_first_files(spark, source, 10).collect()} == {("K", "x"), ("K", "y"), ("L m", "z")}
    assert sample_first_files(spark, source, 1).count() == 1


def test_a_refused_job_leaves_nothing_behind(spark, scratch_dir):
    source, taken = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "taken")
    spark.createDataFrame([("K\tP\tC\tO\tF\tG\tx",)], "line string").write.parquet(source)
    os.makedirs(taken)
    free = os.path.join(scratch_dir, "free")
    with pytest.raises(FileExistsError):
        jobs.closest_relative_job(spark, source, free, taken, fmt="parquet")
    with pytest.raises(FileExistsError):
        jobs.reports_job(spark, source, free, taken, fmt="parquet")
    assert not os.path.exists(free)


def test_a_line_break_in_a_parquet_line_stops_the_listing(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "relatives")
    spark.createDataFrame([("K\tP\tC\tO\tF\tG\tx\ny",), ("K\tP\tC\tO\tF\tG\tz",)], "line string").write.parquet(source)
    with pytest.raises(Exception, match="line break inside species"):
        jobs.closest_relative_job(spark, source, out, fmt="parquet")


def test_refreshed_listing_sets_unusual_names_and_lines_aside(spark, scratch_dir):
    source, earlier = os.path.join(scratch_dir, "records"), os.path.join(scratch_dir, "earlier")
    outputs = [os.path.join(scratch_dir, name) for name in ("listing", "changes", "set_aside", "malformed")]
    records(spark, ["a", "a", "b", "x\ty", "old"]).filter("species != 'old'").write.parquet(source)
    spark.createDataFrame([("b\ta\tgenus - G\t1",), ("old\t\t\t0",), ("broken",)], "line string").write.parquet(earlier)
    jobs.refresh_job(spark, source, earlier, *outputs, fmt="parquet")
    listing, malformed = (sorted(r[0] for r in spark.read.text(path).collect()) for path in (outputs[0], outputs[3]))
    assert listing == ["a\tb\tgenus - G\t1", "b\ta\tgenus - G\t2"]
    assert [r["species"] for r in spark.read.parquet(outputs[2]).collect()] == ["x\ty"]
    assert len(malformed) == 1 and malformed[0].startswith("broken\t")
    changes = {(r["species"], r["change"]) for r in spark.read.parquet(outputs[1]).collect()}
    assert changes == {("a", "new_species"), ("b", "same"), ("x\ty", "new_species"), ("old", "gone_species")}
    with pytest.raises(FileExistsError):
        jobs.refresh_job(spark, source, earlier, *outputs, fmt="parquet")


def test_curation_writes_every_record_once(spark, scratch_dir):
    source, kept, left = (os.path.join(scratch_dir, name) for name in ("records", "kept", "left"))
    rows = [(1, "K", "G", "s", "PRESENT"), (1, "K", "G", "s", "PRESENT"), (2, "K", None, "s", None), (3, "K", "G", None, None), (4, "K", "G", "s", "ABSENT"), (5, "K", None, "t", None)]
    full = [(i, k, "P", "C", "O", "F", g, s, status) for i, k, g, s, status in rows]
    spark.createDataFrame(full, f"gbifid long, {NAMES}, occurrencestatus string").write.parquet(source)
    jobs.curation_job(spark, source, kept, left)
    assert {(r["gbifid"], r["genus"], r["recovered"]) for r in spark.read.parquet(kept).collect()} == {(1, "G", False), (2, "G", True)}
    assert {(r["gbifid"], r["reason"]) for r in spark.read.parquet(left).collect()} == {(3, "no species"), (4, "absent"), (5, "no match")}
