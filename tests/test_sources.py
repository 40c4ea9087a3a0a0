"""Sources, sinks and session helpers."""

from __future__ import annotations

import os

import pytest

from cladewise.session import checkpoint_root, fresh_work_dir
from cladewise.sources import read_lines, reject_separators, s3_path, s3_public_bucket_conf, write_lines


def test_anonymous_bucket_settings_name_only_that_bucket():
    conf = s3_public_bucket_conf("open-data")
    assert conf == {
        "spark.hadoop.fs.s3a.bucket.open-data.aws.credentials.provider":
            "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider"
    }
    assert s3_path("open-data", "/occurrence/2022/") == "s3a://open-data/occurrence/2022/"


def test_text_round_trip_keeps_lines_verbatim(spark, scratch_dir):
    # Made-up lines with the awkward cases a text sink must keep verbatim.
    lines = ["a\tb\t", "", "  spaced  ", '"quoted"', "é composed", "e\u0301 decomposed"]
    out = os.path.join(scratch_dir, "lines")
    write_lines(spark.createDataFrame([(x,) for x in lines], "line string"), out)
    assert sorted(r["line"] for r in read_lines(spark, out).collect()) == sorted(lines)
    with pytest.raises(Exception, match="already exists"):
        write_lines(spark.createDataFrame([("x",)], "line string"), out)
    write_lines(spark.createDataFrame([("x",)], "line string"), out, mode="overwrite", single_file=True)
    assert [r["line"] for r in read_lines(spark, out + "/").collect()] == ["x"]


def test_line_breaks_inside_values_stop_the_write(spark, scratch_dir):
    # A made-up value holding a line break.
    df = reject_separators(spark.createDataFrame([("two\nlines",)], "line string"), ["line"])
    with pytest.raises(Exception, match="line break"):
        write_lines(df, os.path.join(scratch_dir, "broken"))


def test_unknown_line_format_is_refused(spark):
    with pytest.raises(ValueError):
        read_lines(spark, "/nowhere", fmt="csv")


def test_work_folders_live_under_the_session_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = fresh_work_dir(spark, "job"), fresh_work_dir(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second


def test_session_settings_for_the_jobs(spark):
    from cladewise.session import SCALE_SETTINGS, build_session

    session = build_session(master="local[2]", shuffle_partitions=12)
    try:
        assert session.conf.get("spark.sql.shuffle.partitions") == "12"
        assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
        assert SCALE_SETTINGS["spark.sql.adaptive.autoBroadcastJoinThreshold"] == "64m"
    finally:
        # The test session is shared: put back what the other tests expect.
        session.conf.set("spark.sql.shuffle.partitions", "8")
        session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        session.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
