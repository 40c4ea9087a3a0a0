"""Queries over the sightings text (one tab-separated lineage per line).

Each function takes ``(spark, data_dir)``, reads ``sighting_lines`` from the
folder and returns a DataFrame. Valid lines have exactly seven tab-separated
fields and a non-empty species; the others are left out (and can be listed
with :func:`malformed_sighting_lines`). The ``*_SQL`` constants state the
same results in DuckDB SQL and are what the tests compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cladewise.operators import counts as counting
from cladewise.operators import parse, relatives, reports
from cladewise.plans import sql
from cladewise.plans.tables import load_sighting_lines


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.count_sighting_lines(load_sighting_lines(spark, data_dir))


def parse_sighting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the headerless sightings text into seven rank columns, one row per valid line."""
    return parse.parse_sighting_lines(load_sighting_lines(spark, data_dir))


PARSE_SIGHTING_LINES_SQL = sql.SIGHTINGS_FROM_LINES_SQL


def malformed_sighting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the sightings lines that cannot be read, each with its reason."""
    return parse.malformed_sighting_lines(load_sighting_lines(spark, data_dir))


MALFORMED_SIGHTING_LINES_SQL = """
SELECT line, CASE WHEN line = '' THEN 'blank'
                  WHEN len(f) < 7 THEN 'too_few_fields'
                  WHEN len(f) > 7 THEN 'too_many_fields'
                  ELSE 'empty_species' END AS reason
FROM (SELECT line, string_split(line, chr(9)) AS f FROM sighting_lines)
WHERE NOT (len(f) = 7 AND f[7] <> '')
"""


def species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per distinct lineage of the sightings text."""
    return _counts(spark, data_dir)


SPECIES_COUNTS_SQL = sql.counts_sql(sql.SIGHTINGS_FROM_LINES_SQL)


def taxon_sighting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings, lineages and species names under every taxon from kingdom to genus."""
    return counting.taxon_totals(_counts(spark, data_dir))


TAXON_SIGHTING_TOTALS_SQL = " UNION ALL ".join(
    f"""
SELECT CAST({d} AS INTEGER) AS depth, [{", ".join(sql.GENUS_PATH_SQL.split(", ")[:d])}] AS prefix,
       sum(sightings) AS sightings, count(*) AS lineages,
       count(DISTINCT species) AS species_names
FROM ({SPECIES_COUNTS_SQL}) AS c
GROUP BY {", ".join(sql.GENUS_PATH_SQL.split(", ")[:d])}
"""
    for d in range(1, 7)
)


def closest_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lineage's most-sighted relative at the nearest shared rank (multi-species genera pool)."""
    return relatives.closest_relatives(_counts(spark, data_dir))


_RELATIVES = sql.relatives_sql(sql.SIGHTINGS_FROM_LINES_SQL)
CLOSEST_RELATIVE_SQL = sql.relatives_columns_sql(_RELATIVES)


def closest_relative_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relatives listing as the closest-relative job writes it, one line per lineage."""
    return reports.relative_lines(closest_relative(spark, data_dir))


CLOSEST_RELATIVE_TEXT_SQL = f"""
SELECT species || chr(9) || coalesce(relative, '') || chr(9)
       || coalesce(level || ' - ' || taxon, '') || chr(9)
       || CAST(relative_sightings AS VARCHAR) AS line
FROM ({_RELATIVES}) AS r
"""


def closest_relative_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest relative with every lineage eligible, single-species genera included."""
    return relatives.closest_relatives(_counts(spark, data_dir), pool="all")


_RELATIVES_ALL = sql.relatives_sql(sql.SIGHTINGS_FROM_LINES_SQL, pool="all")
CLOSEST_RELATIVE_ALL_SQL = sql.relatives_columns_sql(_RELATIVES_ALL)


def relative_up_to_genus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genus step alone: the most-sighted other species of the lineage's own genus."""
    return relatives.closest_relatives(_counts(spark, data_dir), up_to="genus")


def relative_up_to_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer after the genus and family steps."""
    return relatives.closest_relatives(_counts(spark, data_dir), up_to="family")


def relative_up_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer after the genus to order steps."""
    return relatives.closest_relatives(_counts(spark, data_dir), up_to="order")


def relative_up_to_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer after the genus to class steps."""
    return relatives.closest_relatives(_counts(spark, data_dir), up_to="class")


def relative_up_to_phylum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer after the genus to phylum steps, one short of the full climb."""
    return relatives.closest_relatives(_counts(spark, data_dir), up_to="phylum")


RELATIVE_UP_TO_GENUS_SQL = sql.relatives_columns_sql(sql.relatives_sql(sql.SIGHTINGS_FROM_LINES_SQL, min_depth=6))
RELATIVE_UP_TO_FAMILY_SQL = sql.relatives_columns_sql(sql.relatives_sql(sql.SIGHTINGS_FROM_LINES_SQL, min_depth=5))
RELATIVE_UP_TO_ORDER_SQL = sql.relatives_columns_sql(sql.relatives_sql(sql.SIGHTINGS_FROM_LINES_SQL, min_depth=4))
RELATIVE_UP_TO_CLASS_SQL = sql.relatives_columns_sql(sql.relatives_sql(sql.SIGHTINGS_FROM_LINES_SQL, min_depth=3))
RELATIVE_UP_TO_PHYLUM_SQL = sql.relatives_columns_sql(sql.relatives_sql(sql.SIGHTINGS_FROM_LINES_SQL, min_depth=2))


def relative_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lineage's answer after the genus, family, order, class, phylum and kingdom steps."""
    return relatives.relatives_by_step(_counts(spark, data_dir))


RELATIVE_BY_STEP_SQL = sql.relatives_by_step_sql(sql.SIGHTINGS_FROM_LINES_SQL)


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most-sighted species names of every taxon, among multi-species genera."""
    return relatives.top_candidates(_counts(spark, data_dir))


TOP_CANDIDATES_SQL = f"""
WITH counts AS ({SPECIES_COUNTS_SQL}),
pool AS (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY {sql.GENUS_PATH_SQL}) AS n_in_genus FROM counts
  ) WHERE n_in_genus >= 2
),
per_name AS (
""" + " UNION ALL ".join(
    f"""
  SELECT CAST({d} AS INTEGER) AS depth, [{", ".join(sql.GENUS_PATH_SQL.split(", ")[:d])}] AS prefix,
         species, max(sightings) AS sightings
  FROM pool GROUP BY {", ".join(sql.GENUS_PATH_SQL.split(", ")[:d])}, species
"""
    for d in range(1, 7)
) + """
),
ranked AS (
  SELECT depth, prefix,
         CAST(row_number() OVER (PARTITION BY depth, prefix ORDER BY sightings DESC, species ASC) AS INTEGER)
           AS position,
         species, sightings
  FROM per_name
)
SELECT * FROM ranked WHERE position <= 2
"""


def pool_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineages whose answer differs between the multi-species-genera pool and the all-lineages pool."""
    return reports.pool_differences(_counts(spark, data_dir))


POOL_DIFFERENCES_SQL = f"""
SELECT a.kingdom, a.phylum, a."class", a."order", a.family, a.genus, a.species,
       a.relative AS relative_congeneric, a.level AS level_congeneric,
       a.relative_sightings AS relative_sightings_congeneric,
       b.relative AS relative_all, b.level AS level_all,
       b.relative_sightings AS relative_sightings_all
FROM ({_RELATIVES}) AS a JOIN ({_RELATIVES_ALL}) AS b
  ON a.kingdom = b.kingdom AND a.phylum = b.phylum AND a."class" = b."class"
 AND a."order" = b."order" AND a.family = b.family AND a.genus = b.genus AND a.species = b.species
WHERE a.relative IS DISTINCT FROM b.relative OR a.level IS DISTINCT FROM b.level
   OR a.relative_sightings IS DISTINCT FROM b.relative_sightings
"""


def level_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineages per resolving rank with every lineage eligible as a relative."""
    return reports.lineage_level_counts(_counts(spark, data_dir), pool="all")


LEVEL_COUNTS_ALL_SQL = sql.level_counts_sql(_RELATIVES_ALL)


def unresolved_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineages with no relative at any rank, with their own sighting counts."""
    return reports.unresolved_lineages(_counts(spark, data_dir))


UNRESOLVED_LINEAGES_SQL = f"SELECT {sql.RANKS_SQL}, sightings FROM ({_RELATIVES}) AS r WHERE level IS NULL"


def monotypic_genera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genus paths holding a single lineage, with that lineage's species and count."""
    return counting.monotypic_genera(_counts(spark, data_dir))


MONOTYPIC_GENERA_SQL = f"""
SELECT {sql.GENUS_PATH_SQL}, min(species) AS species, min(sightings) AS sightings
FROM ({SPECIES_COUNTS_SQL}) AS c
GROUP BY {sql.GENUS_PATH_SQL} HAVING count(*) = 1
"""


def homonym_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species names shared by two or more lineages."""
    return counting.homonyms(_counts(spark, data_dir))


HOMONYM_REPORT_SQL = f"""
SELECT species, count(*) AS lineages, sum(sightings) AS sightings
FROM ({SPECIES_COUNTS_SQL}) AS c GROUP BY species HAVING count(*) >= 2
"""


def relative_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lineages take each species name as their closest relative, and how many at genus."""
    return reports.relative_popularity(closest_relative(spark, data_dir))


RELATIVE_POPULARITY_SQL = f"""
SELECT relative, count(*) AS n_species, count(*) FILTER (WHERE level = 'genus') AS nearest
FROM ({_RELATIVES}) AS r WHERE relative IS NOT NULL GROUP BY relative
"""


def level_counts_by_kingdom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The level report split by kingdom."""
    return reports.lineage_level_counts(_counts(spark, data_dir), by=["kingdom"])


LEVEL_COUNTS_BY_KINGDOM_SQL = f"""
SELECT kingdom, coalesce(level, 'None') AS level, count(*) AS n_species
FROM ({_RELATIVES}) AS r GROUP BY kingdom, coalesce(level, 'None')
"""


def taxon_name_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxon names used under two or more parent paths at the same rank, phylum to species."""
    return counting.taxon_name_reuse(_counts(spark, data_dir))


_NAME_RANKS = sql.RANKS_SQL.split(", ")
TAXON_NAME_REUSE_SQL = f"""
SELECT rank, name, count(DISTINCT path) AS parent_paths, sum(sightings) AS sightings
FROM (
""" + " UNION ALL ".join(
    f"  SELECT '{r.strip(chr(34))}' AS rank, {r} AS name, [{', '.join(_NAME_RANKS[:i])}] AS path, sightings "
    f"FROM ({SPECIES_COUNTS_SQL}) AS c\n"
    for i, r in enumerate(_NAME_RANKS) if i > 0
) + """) AS u
GROUP BY rank, name HAVING count(DISTINCT path) >= 2
"""


def genus_peer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genus path: lineages, ordered lineage pairs and summed peer sightings, without making pairs."""
    return counting.genus_peer_summary(_counts(spark, data_dir))


GENUS_PEER_SUMMARY_SQL = f"""
SELECT {sql.GENUS_PATH_SQL}, count(*) AS lineages, count(*) * count(*) AS ordered_pairs,
       sum(sightings) AS sightings, count(*) * sum(sightings) AS peer_sightings
FROM ({SPECIES_COUNTS_SQL}) AS c GROUP BY {sql.GENUS_PATH_SQL}
"""


def kingdom_resolution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kingdom: lineages, sightings, and how many find their relative at genus, above it or not at all."""
    return reports.kingdom_resolution_summary(_counts(spark, data_dir))


KINGDOM_RESOLUTION_SUMMARY_SQL = f"""
WITH coded AS (
  SELECT kingdom, count(*) AS lineages, sum(sightings) AS sightings,
         count(*) FILTER (WHERE level = 'genus') AS at_genus,
         count(*) FILTER (WHERE level IS NOT NULL AND level <> 'genus') AS above_genus,
         count(*) FILTER (WHERE level IS NULL) AS unresolved
  FROM ({_RELATIVES}) AS r GROUP BY kingdom
),
everyone AS (
  SELECT kingdom,
         count(*) FILTER (WHERE level IS NOT NULL AND level <> 'genus') AS above_genus_all,
         count(*) FILTER (WHERE level IS NULL) AS unresolved_all
  FROM ({_RELATIVES_ALL}) AS r GROUP BY kingdom
)
SELECT coded.*, everyone.above_genus_all, everyone.unresolved_all
FROM coded JOIN everyone ON coded.kingdom = everyone.kingdom
"""
