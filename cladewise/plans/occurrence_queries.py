"""Queries over raw occurrence records.

Each function takes ``(spark, data_dir)``, reads ``occurrences`` from the
folder and returns a DataFrame. A record is a sighting when its seven rank
names are all present (an empty string counts as present); repeated records
and ``ABSENT`` records count like any other. The ``*_SQL`` constants state
the same results in DuckDB SQL and are what the tests compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cladewise.operators import counts as counting
from cladewise.operators import ingest, relatives, reports, sketches
from cladewise.functions.lineage import all_present
from cladewise.functions.lines import format_sighting_line
from cladewise.plans import sql
from cladewise.plans.tables import OCCURRENCES, load_occurrences, table_path
from cladewise.schema import LINEAGE_RANKS
from cladewise.sources.text import LINE


def _sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_sightings(load_occurrences(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counting.species_counts(_sightings(spark, data_dir))


def ingest_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sightings data set: every record with all seven ranks, reduced to them."""
    return _sightings(spark, data_dir)


INGEST_SIGHTINGS_SQL = sql.SIGHTINGS_FROM_OCCURRENCES_SQL


def project_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence record reduced to its seven rank columns, nulls kept."""
    return ingest.project_ranks(load_occurrences(spark, data_dir))


PROJECT_RANKS_SQL = f"SELECT {sql.RANKS_SQL} FROM occurrences"


def sample_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test sample of the ingest: the first 1,000 sightings in file order."""
    return ingest.sample_first_files(spark, table_path(data_dir, OCCURRENCES), n=1000)


# DuckDB keeps the stored row order of a scan without ORDER BY, so LIMIT takes
# the first rows in file order.
SAMPLE_SIGHTINGS_SQL = f"{sql.SIGHTINGS_FROM_OCCURRENCES_SQL} LIMIT 1000"


def sightings_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full sightings file as text lines: the seven ranks of every sighting joined by tabs."""
    return _sightings(spark, data_dir).select(format_sighting_line(LINEAGE_RANKS).alias(LINE))


SIGHTINGS_TEXT_SQL = f"""
SELECT concat_ws(chr(9), {sql.RANKS_SQL}) AS line FROM ({sql.SIGHTINGS_FROM_OCCURRENCES_SQL}) AS s
"""


def ingest_null_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rank, records lacking it and records dropped first because of it."""
    return ingest.null_rank_summary(load_occurrences(spark, data_dir))


_RANK_COLUMNS = sql.RANKS_SQL.split(", ")
INGEST_NULL_SUMMARY_SQL = " UNION ALL ".join(
    f"""
SELECT '{c.strip('"')}' AS rank, count(*) FILTER (WHERE {c} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {" AND ".join([f"{p} IS NOT NULL" for p in _RANK_COLUMNS[:i]] + [f"{c} IS NULL"])})
         AS first_null_rows
FROM occurrences
"""
    for i, c in enumerate(_RANK_COLUMNS)
)


def species_counts_from_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per distinct complete lineage among raw records."""
    return _counts(spark, data_dir)


SPECIES_COUNTS_FROM_OCCURRENCES_SQL = sql.counts_sql(sql.SIGHTINGS_FROM_OCCURRENCES_SQL)


def top_sighted_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most-sighted complete lineages, numbered 1 to 20."""
    return counting.top_lineages(_counts(spark, data_dir), n=20)


TOP_SIGHTED_LINEAGES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (
           ORDER BY sightings DESC, species, kingdom, phylum, "class", "order", family, genus
         ) AS INTEGER) AS position,
         {sql.RANKS_SQL}, sightings
  FROM ({SPECIES_COUNTS_FROM_OCCURRENCES_SQL}) AS c
) WHERE position <= 20
"""


def closest_relative_from_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and closest relative as one job, from raw records to each lineage's answer."""
    return relatives.closest_relatives(_counts(spark, data_dir))


_RELATIVES = sql.relatives_sql(sql.SIGHTINGS_FROM_OCCURRENCES_SQL)
CLOSEST_RELATIVE_FROM_OCCURRENCES_SQL = sql.relatives_columns_sql(_RELATIVES)


def closest_relative_all_from_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The biologist's question from raw records: any lineage may be the relative."""
    return relatives.closest_relatives(_counts(spark, data_dir), pool="all")


CLOSEST_RELATIVE_ALL_FROM_OCCURRENCES_SQL = sql.relatives_columns_sql(
    sql.relatives_sql(sql.SIGHTINGS_FROM_OCCURRENCES_SQL, pool="all")
)


def occurrences_to_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three steps end to end: lineages per rank that supplied their closest relative."""
    return reports.lineage_level_counts(_counts(spark, data_dir))


OCCURRENCES_TO_LEVEL_COUNTS_SQL = sql.level_counts_sql(_RELATIVES)


def approx_distinct_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct complete lineages per kingdom (HyperLogLog, 0.8% standard error)."""
    return sketches.approx_distinct_lineages(_sightings(spark, data_dir))


def approx_heavy_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineages holding at least one percent of all sightings, with their share."""
    return sketches.heavy_lineages(_sightings(spark, data_dir), min_share=0.01)


def species_counts_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per complete lineage with repeated records (same record id) counted once."""
    return counting.distinct_record_counts(load_occurrences(spark, data_dir))


SPECIES_COUNTS_DISTINCT_RECORDS_SQL = f"""
SELECT {sql.RANKS_SQL}, count(DISTINCT gbifid) AS sightings
FROM occurrences
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _RANK_COLUMNS)} AND gbifid IS NOT NULL
GROUP BY {sql.RANKS_SQL}
"""


def dataset_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publishing dataset: records, complete records and distinct complete lineages."""
    return counting.dataset_contributions(load_occurrences(spark, data_dir))


DATASET_CONTRIBUTIONS_SQL = f"""
SELECT datasetkey, count(*) AS records,
       count(*) FILTER (WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _RANK_COLUMNS)}) AS sightings,
       count(DISTINCT CASE WHEN {" AND ".join(f"{c} IS NOT NULL" for c in _RANK_COLUMNS)}
                           THEN [{sql.RANKS_SQL}] END) AS lineages
FROM occurrences GROUP BY datasetkey
"""


def relative_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each lineage's closest relative changes when the largest dataset is left out."""
    occurrences = load_occurrences(spark, data_dir)
    complete = occurrences.filter(all_present(LINEAGE_RANKS))
    return reports.relative_stability(complete.select("datasetkey", *LINEAGE_RANKS))


_COMPLETE_RECORDS_SQL = f"""
SELECT datasetkey, {sql.RANKS_SQL} FROM occurrences
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _RANK_COLUMNS)}
"""
_LARGEST_DATASET_SQL = f"""
SELECT datasetkey FROM ({_COMPLETE_RECORDS_SQL}) AS r
GROUP BY datasetkey ORDER BY count(*) DESC, datasetkey ASC LIMIT 1
"""
RELATIVE_STABILITY_SQL = f"""
WITH full_answers AS ({sql.relatives_sql(f"SELECT {sql.RANKS_SQL} FROM ({_COMPLETE_RECORDS_SQL}) AS r")}),
reduced_answers AS ({sql.relatives_sql(
    f"SELECT {sql.RANKS_SQL} FROM ({_COMPLETE_RECORDS_SQL}) AS r "
    f"WHERE datasetkey IS DISTINCT FROM ({_LARGEST_DATASET_SQL})"
)})
SELECT a.kingdom, a.phylum, a."class", a."order", a.family, a.genus, a.species,
       a.relative, a.level, b.relative AS relative_without, b.level AS level_without,
       ({_LARGEST_DATASET_SQL}) AS datasetkey,
       NOT (a.relative IS NOT DISTINCT FROM b.relative AND a.level IS NOT DISTINCT FROM b.level) AS changed
FROM full_answers a LEFT JOIN reduced_answers b
  ON a.kingdom = b.kingdom AND a.phylum = b.phylum AND a."class" = b."class" AND a."order" = b."order"
 AND a.family = b.family AND a.genus = b.genus AND a.species = b.species
"""
