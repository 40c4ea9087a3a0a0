"""Queries on where and when species are sighted, and on records that belong together.

Where SQL can state a result, the DuckDB SQL stands beside the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cladewise.functions.lineage import all_present
from cladewise.operators import areas, associations, linkage, places, records, sketches, variants
from cladewise.plans import sql
from cladewise.plans.tables import load_occurrences
from cladewise.schema import LINEAGE_RANKS

_SIGHTED = " AND ".join(f"{c} IS NOT NULL" for c in sql.RANKS_SQL.split(", ")) + " AND occurrencestatus IS DISTINCT FROM 'ABSENT'"


def spatial_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probably misplaced or misidentified records: over 1,000 km from every other one of their lineage."""
    return places.spatial_outliers(load_occurrences(spark, data_dir))


def species_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent of occurrence and area of occupancy of each lineage, from which red-list assessments start."""
    return places.species_ranges(load_occurrences(spark, data_dir))


def priority_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty one-degree cells that together protect the most species, in the order of what each adds."""
    return areas.priority_areas(load_occurrences(spark, data_dir))


def latitude_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Southern edge, middle and northern edge of each lineage's sightings by decade."""
    return places.latitude_shifts(load_occurrences(spark, data_dir))


def related_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of records that different datasets publish of one specimen or observation."""
    return linkage.related_records(load_occurrences(spark, data_dir))


RELATED_RECORDS_SQL = f"""
WITH RECURSIVE records AS (
  SELECT DISTINCT gbifid, datasetkey, {sql.RANKS_SQL}, nullif(institutioncode, '') AS institution, nullif(catalognumber, '') AS number,
         nullif(recordedby, '') AS observer, eventdate::DATE AS day
  FROM occurrences WHERE occurrencestatus IS DISTINCT FROM 'ABSENT'
),
links AS (
  SELECT a.gbifid AS one, b.gbifid AS two FROM records a JOIN records b USING (institution, number, kingdom) WHERE a.datasetkey <> b.datasetkey
  UNION
  SELECT a.gbifid, b.gbifid FROM records a JOIN records b USING (observer, day, {sql.RANKS_SQL}) WHERE a.datasetkey <> b.datasetkey
),
reached AS (SELECT one, two FROM links UNION SELECT r.one, l.two FROM reached r JOIN links l ON r.two = l.one)
SELECT one AS gbifid, min(two) AS group_id, count(DISTINCT two) AS records, count(DISTINCT datasetkey) AS datasets
FROM reached JOIN records ON records.gbifid = two GROUP BY one
"""


def misspelt_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare species names that are probably misspellings of a much more common one."""
    sighted = load_occurrences(spark, data_dir).filter(all_present(LINEAGE_RANKS) & ~records.is_absence())
    return variants.misspelt_names(sighted.select(records.RECORD_ID, "kingdom", "species").distinct())


# Compares all pairs of names of a kingdom, so it is meant for small tables.
MISSPELT_NAMES_SQL = rf"""
WITH seen AS (SELECT DISTINCT gbifid, kingdom, species FROM occurrences WHERE {_SIGHTED}),
names AS (
  SELECT kingdom, species, regexp_replace(lower(strip_accents(species)), '[^\p{{L}}]', '', 'g') AS letters, count(*) AS n FROM seen GROUP BY kingdom, species
),
spellings AS (SELECT kingdom, letters, sum(n)::BIGINT AS n, first(species ORDER BY n DESC, species) AS species FROM names GROUP BY kingdom, letters),
pairs AS (
  SELECT a.kingdom, a.letters, a.species, a.n AS sightings, b.species AS likely_species, b.n AS likely_sightings,
         levenshtein(a.letters, b.letters)::INT AS distance, b.letters AS likely
  FROM spellings a JOIN spellings b ON a.kingdom = b.kingdom AND b.n >= 10 * a.n
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kingdom, letters ORDER BY distance, likely_sightings DESC, likely) AS place
  FROM pairs WHERE distance BETWEEN 1 AND 2
)
SELECT kingdom, species, sightings, likely_species, likely_sightings, distance FROM ranked WHERE place = 1
"""


def species_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lineages gain or lose ground over the years within their family's sightings."""
    return records.species_trends(load_occurrences(spark, data_dir))


SPECIES_TRENDS_SQL = f"""
WITH seen AS (SELECT DISTINCT gbifid, {sql.RANKS_SQL}, year FROM occurrences WHERE {_SIGHTED} AND year IS NOT NULL),
lineages AS (SELECT {sql.RANKS_SQL}, count(*) AS sightings FROM seen GROUP BY ALL),
families AS (SELECT kingdom, phylum, "class", "order", family, count(*) AS family_sightings FROM seen GROUP BY ALL)
SELECT {", ".join(f"l.{c}" for c in sql.RANKS_SQL.split(", "))}, any_value(l.sightings) AS sightings,
       any_value(l.sightings / family_sightings) AS share,
       CASE WHEN min(s.year) < max(s.year) THEN regr_slope((s.genus = l.genus AND s.species = l.species)::INT::DOUBLE, s.year) END AS trend
FROM lineages l JOIN families f USING (kingdom, phylum, "class", "order", family) JOIN seen s USING (kingdom, phylum, "class", "order", family)
GROUP BY ALL
"""


def observer_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The field trips of each observer, by which trend and occupancy studies measure effort."""
    return linkage.observer_trips(load_occurrences(spark, data_dir))


OBSERVER_TRIPS_SQL = f"""
WITH used AS (
  SELECT DISTINCT gbifid, recordedby, eventdate::DATE AS day, CASE WHEN {_SIGHTED} THEN ({sql.RANKS_SQL}) END AS lineage
  FROM occurrences WHERE recordedby IS NOT NULL AND eventdate IS NOT NULL
),
starts AS (
  SELECT recordedby, day FROM (SELECT DISTINCT recordedby, day FROM used)
  QUALIFY coalesce(day - lag(day) OVER (PARTITION BY recordedby ORDER BY day) > 3, true)
)
SELECT u.recordedby, s.day AS first_day, max(u.day) AS last_day, count(DISTINCT u.day) AS days, count(*) AS records, count(DISTINCT lineage) AS lineages
FROM used u ASOF JOIN starts s ON u.recordedby = s.recordedby AND u.day >= s.day GROUP BY ALL
"""


def country_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many species every two countries share, and how alike their species lists are."""
    return sketches.country_overlap(load_occurrences(spark, data_dir))


# Exact, as the sketches are for lists of up to 65,536 species.
COUNTRY_OVERLAP_SQL = f"""
WITH lists AS (SELECT countrycode, {sql.RANKS_SQL} FROM occurrences WHERE {_SIGHTED} AND countrycode IS NOT NULL GROUP BY ALL),
sizes AS (SELECT countrycode, count(*) AS n FROM lists GROUP BY ALL),
pairs AS (SELECT a.countrycode AS a, b.countrycode AS b, count(*) AS n FROM lists a JOIN lists b USING ({sql.RANKS_SQL}) GROUP BY ALL)
SELECT a.countrycode AS country_a, b.countrycode AS country_b, coalesce(p.n, 0) AS shared,
       a.n + b.n - coalesce(p.n, 0) AS combined, coalesce(p.n, 0) / (a.n + b.n - coalesce(p.n, 0)) AS similarity
FROM sizes a JOIN sizes b ON a.countrycode < b.countrycode LEFT JOIN pairs p ON p.a = a.countrycode AND p.b = b.countrycode
"""


def species_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species sighted in the same one-degree cells, with how much more or less often than by chance."""
    return associations.species_associations(load_occurrences(spark, data_dir))


_OTHER = [c.strip('"') for c in sql.RANKS_SQL.split(", ")]
SPECIES_ASSOCIATIONS_SQL = f"""
WITH seen AS (
  SELECT DISTINCT ({sql.RANKS_SQL}) AS lineage, {sql.RANKS_SQL}, floor(decimallatitude) AS lat, floor(decimallongitude) AS lon
  FROM occurrences WHERE {_SIGHTED} AND decimallatitude BETWEEN -90 AND 90 AND decimallongitude BETWEEN -180 AND 180
    AND NOT (decimallatitude = 0 AND decimallongitude = 0)
),
total AS (SELECT count(DISTINCT (lat, lon)) AS n FROM seen),
sizes AS (SELECT lineage, {sql.RANKS_SQL}, count(*) AS cells FROM seen GROUP BY ALL),
pairs AS (
  SELECT a.lineage AS one, b.lineage AS two, count(*) AS shared FROM seen a JOIN seen b USING (lat, lon) WHERE a.lineage < b.lineage GROUP BY ALL
)
SELECT {", ".join(f'a."{c}"' for c in _OTHER)}, {", ".join(f'b."{c}" AS other_{c}' for c in _OTHER)},
       a.cells, b.cells AS other_cells, shared AS shared_cells, shared * n / (a.cells * b.cells) AS ratio
FROM pairs JOIN sizes a ON a.lineage = one JOIN sizes b ON b.lineage = two CROSS JOIN total WHERE shared * 1000 >= n
"""
