"""Queries over a relatives listing (the text output of the closest-relative job).

Each function takes ``(spark, data_dir)``, reads ``relative_lines`` from the
folder and returns a DataFrame. A line is well formed when it has exactly
four tab-separated fields, the fourth is one to eighteen ASCII digits and
the third is empty or contains ``" - "``. The ``*_SQL`` constants state the
same results in DuckDB SQL and are what the tests compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cladewise.operators import parse, reports
from cladewise.plans import sql
from cladewise.plans.tables import load_relative_lines


def relative_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species per rank that supplied their relative, unresolved ones under ``None``."""
    return reports.level_counts(reports.listing_levels(load_relative_lines(spark, data_dir)))


RELATIVE_REPORTS_SQL = sql.level_counts_sql(sql.LISTING_LEVELS_SQL)


def level_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The level-count report file as ``(level,n)`` lines."""
    return reports.level_count_lines(relative_reports(spark, data_dir))


LEVEL_COUNT_LINES_SQL = f"""
SELECT '(' || level || ',' || CAST(n_species AS VARCHAR) || ')' AS line
FROM ({RELATIVE_REPORTS_SQL}) AS c
"""


def no_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing lines of species without a relative, in the report's ``List(...)`` form."""
    return reports.no_relatives(load_relative_lines(spark, data_dir))


NO_RELATIVES_SQL = f"""
SELECT f[1] AS species, 'List(' || f[1] || ', ' || f[2] || ', , ' || f[4] || ')' AS text
FROM ({sql.LISTING_FIELDS_SQL}) AS w WHERE f[3] = ''
"""


def parse_relative_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing read into typed columns, the label split into level and whole taxon."""
    return parse.parse_relative_lines(load_relative_lines(spark, data_dir))


PARSE_RELATIVE_LINES_SQL = f"""
SELECT f[1] AS species,
       CASE WHEN f[2] = '' THEN NULL ELSE f[2] END AS relative,
       CASE WHEN f[3] = '' THEN NULL ELSE split_part(f[3], ' - ', 1) END AS level,
       CASE WHEN f[3] = '' THEN NULL ELSE f[3][position(' - ' IN f[3]) + 3:] END AS taxon,
       CAST(f[4] AS BIGINT) AS relative_sightings
FROM ({sql.LISTING_FIELDS_SQL}) AS w
"""


def malformed_relative_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the listing lines the report job cannot read, each with its reason."""
    return parse.malformed_relative_lines(load_relative_lines(spark, data_dir))


MALFORMED_RELATIVE_LINES_SQL = """
SELECT line, reason FROM (
  SELECT line, CASE WHEN line = '' THEN 'blank'
                    WHEN len(f) <> 4 THEN 'field_count'
                    WHEN f[3] <> '' AND NOT contains(f[3], ' - ') THEN 'bad_label'
                    WHEN NOT regexp_full_match(f[4], '[0-9]{1,18}') THEN 'bad_count'
               END AS reason
  FROM (SELECT line, string_split(line, chr(9)) AS f FROM relative_lines)
) WHERE reason IS NOT NULL
"""
