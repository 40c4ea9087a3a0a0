"""The file-to-file jobs run as queries: write the files, then read them back.

Each function runs one of the jobs of :mod:`cladewise.plans.jobs` over a
data folder into a fresh work folder under the session's checkpoint folder,
and returns what a reader of the written files gets. They check the sinks
and readers together: what ingest writes must parse back to the sightings,
what the closest-relative job writes must parse back to its answers, and the
report file must hold the level counts. The ``*_SQL`` constants state the
same results in DuckDB SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cladewise.operators.parse import parse_relative_lines, parse_sighting_lines
from cladewise.plans import jobs, occurrence_queries, sql
from cladewise.plans.tables import OCCURRENCES, SIGHTING_LINES, table_path
from cladewise.session import fresh_work_dir
from cladewise.sources.text import read_lines


def ingest_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job, then read its sightings text back into the seven ranks."""
    work = fresh_work_dir(spark, "ingest_text_roundtrip")
    out = os.path.join(work, "sightings")
    jobs.ingest_job(spark, table_path(data_dir, OCCURRENCES), out, os.path.join(work, "sample"))
    return parse_sighting_lines(read_lines(spark, out), empty_species=True)


INGEST_TEXT_ROUNDTRIP_SQL = sql.SIGHTINGS_FROM_OCCURRENCES_SQL


def relatives_listing_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the closest-relative job on the sightings lines, then read the written listing back."""
    work = fresh_work_dir(spark, "relatives_listing_roundtrip")
    out = os.path.join(work, "relatives")
    jobs.closest_relative_job(spark, table_path(data_dir, SIGHTING_LINES), out,
                              os.path.join(work, "malformed"), fmt="parquet")
    return parse_relative_lines(read_lines(spark, out))


RELATIVES_LISTING_ROUNDTRIP_SQL = (
    "SELECT species, relative, level, taxon, relative_sightings "
    f"FROM ({sql.relatives_sql(sql.SIGHTINGS_FROM_LINES_SQL)}) AS r"
)


def level_count_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three steps from the occurrence records, then read the level-count report file."""
    work = fresh_work_dir(spark, "level_count_file")
    levels = os.path.join(work, "levels")
    jobs.pipeline_job(spark, table_path(data_dir, OCCURRENCES), os.path.join(work, "relatives"), levels,
                      os.path.join(work, "no_relatives"))
    return read_lines(spark, levels)


LEVEL_COUNT_FILE_SQL = f"""
SELECT '(' || level || ',' || CAST(n_species AS VARCHAR) || ')' AS line
FROM ({occurrence_queries.OCCURRENCES_TO_LEVEL_COUNTS_SQL}) AS c
"""
