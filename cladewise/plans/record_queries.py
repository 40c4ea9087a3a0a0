"""Queries that curate and profile occurrence records, each beside the DuckDB SQL of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cladewise.functions.lineage import all_present
from cladewise.operators import counts, records, relatives, variants
from cladewise.operators.ingest import clean_sightings
from cladewise.plans import jobs, sql
from cladewise.plans.tables import OCCURRENCES, RELATIVE_LINES, load_occurrences, table_path
from cladewise.schema import LINEAGE_RANKS
from cladewise.session import fresh_work_dir

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in sql.RANKS_SQL.split(", "))
_PRESENT = "occurrencestatus IS DISTINCT FROM 'ABSENT'"


def closest_relative_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest relatives within each country alone: the country is one more rank above the kingdom."""
    ranks = ("countrycode", *LINEAGE_RANKS)
    sightings = load_occurrences(spark, data_dir).filter(all_present(ranks))
    return relatives.closest_relatives(counts.species_counts(sightings, ranks), ranks, up_to="kingdom")


CLOSEST_RELATIVE_BY_COUNTRY_SQL = f"""
WITH counts AS (
  SELECT countrycode, {sql.RANKS_SQL}, count(*) AS sightings FROM occurrences
  WHERE {_COMPLETE} AND countrycode IS NOT NULL GROUP BY ALL
),
pool AS (SELECT * FROM counts QUALIFY count(*) OVER (PARTITION BY countrycode, {sql.GENUS_PATH_SQL}) > 1),
best AS (
  SELECT s.*, p.species AS relative, p.sightings AS relative_sightings,
         1 + (s.phylum = p.phylum)::INT * (1 + (s."class" = p."class")::INT * (1 + (s."order" = p."order")::INT
           * (1 + (s.family = p.family)::INT * (1 + (s.genus = p.genus)::INT)))) AS depth
  FROM counts s LEFT JOIN pool p ON s.countrycode = p.countrycode AND s.kingdom = p.kingdom AND s.species <> p.species
  QUALIFY row_number() OVER (
    PARTITION BY s.countrycode, s.kingdom, s.phylum, s."class", s."order", s.family, s.genus, s.species
    ORDER BY depth DESC, p.sightings DESC, p.species) = 1
)
SELECT countrycode, {sql.RANKS_SQL}, relative,
       ['kingdom', 'phylum', 'class', 'order', 'family', 'genus'][depth] AS level,
       [{sql.GENUS_PATH_SQL}][depth] AS taxon, coalesce(relative_sightings, 0) AS relative_sightings
FROM best
"""


def species_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per species, year and one-degree cell, the table that trend studies start from."""
    return records.species_cube(load_occurrences(spark, data_dir))


SPECIES_CUBE_SQL = f"""
WITH placed AS (
  SELECT DISTINCT gbifid, {sql.RANKS_SQL}, year, floor(decimallatitude)::INT AS cell_lat, floor(decimallongitude)::INT AS cell_lon
  FROM occurrences
  WHERE {_COMPLETE} AND {_PRESENT} AND year IS NOT NULL
    AND decimallatitude BETWEEN -90 AND 90 AND decimallongitude BETWEEN -180 AND 180
),
families AS (
  SELECT year, cell_lat, cell_lon, kingdom, phylum, "class", "order", family, count(*) AS family_sightings FROM placed GROUP BY ALL
)
SELECT {sql.RANKS_SQL}, year, cell_lat, cell_lon, count(*) AS sightings, any_value(family_sightings) AS family_sightings
FROM placed JOIN families USING (year, cell_lat, cell_lon, kingdom, phylum, "class", "order", family) GROUP BY ALL
"""


def country_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species richness, diversity and taxonomic distinctness of each country."""
    return records.country_diversity(load_occurrences(spark, data_dir))


# Pairs every two lineages of a country, so it is only meant for small test data.
COUNTRY_DIVERSITY_SQL = f"""
WITH counts AS (
  SELECT countrycode, {sql.RANKS_SQL}, count(DISTINCT gbifid) AS n FROM occurrences
  WHERE {_COMPLETE} AND {_PRESENT} AND countrycode IS NOT NULL GROUP BY ALL
),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY countrycode) AS p FROM counts),
pairs AS (
  SELECT a.countrycode, avg(CASE WHEN a.kingdom <> b.kingdom THEN 7 WHEN a.phylum <> b.phylum THEN 6 WHEN a."class" <> b."class" THEN 5
           WHEN a."order" <> b."order" THEN 4 WHEN a.family <> b.family THEN 3 WHEN a.genus <> b.genus THEN 2 ELSE 1 END) AS distinctness
  FROM counts a JOIN counts b ON a.countrycode = b.countrycode AND ({", ".join(f"a.{c}" for c in sql.RANKS_SQL.split(", "))})
       < ({", ".join(f"b.{c}" for c in sql.RANKS_SQL.split(", "))})
  GROUP BY a.countrycode
)
SELECT countrycode, sum(n)::BIGINT AS sightings, count(*) AS lineages, -sum(p * ln(p)) AS shannon,
       count(*) + count(*) FILTER (n = 1) * (count(*) FILTER (n = 1) - 1) / (2 * (count(*) FILTER (n = 2) + 1)) AS chao1,
       any_value(distinctness) AS distinctness
FROM shares LEFT JOIN pairs USING (countrycode) GROUP BY countrycode
"""


def curate_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records fit for counting, each once, with missing ranks filled in where that is certain.

    Runs the curation job, which sets the other records aside, and reads its table back.
    """
    work = fresh_work_dir(spark, "curate_sightings")
    jobs.curation_job(spark, table_path(data_dir, OCCURRENCES), f"{work}/sightings", f"{work}/left_out")
    return spark.read.parquet(f"{work}/sightings")


CURATE_SIGHTINGS_SQL = f"""
WITH present AS (SELECT DISTINCT gbifid, {sql.RANKS_SQL} FROM occurrences WHERE {_PRESENT}),
lineages AS (SELECT DISTINCT {sql.RANKS_SQL} FROM present WHERE {_COMPLETE})
SELECT *, false AS recovered FROM present WHERE {_COMPLETE}
UNION ALL
SELECT gbifid, {", ".join(f"any_value(l.{c}) AS {c}" for c in sql.RANKS_SQL.split(", "))}, true
FROM present r JOIN lineages l ON r.species = l.species
 AND {" AND ".join(f"coalesce(r.{c} = l.{c}, true)" for c in sql.GENUS_PATH_SQL.split(", "))}
WHERE NOT ({" AND ".join(f"r.{c} IS NOT NULL" for c in sql.RANKS_SQL.split(", "))})
GROUP BY gbifid HAVING count(*) = 1
"""


def refresh_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest relatives of the current records compared with an earlier listing.

    Runs the refresh job, which also writes the new listing, and reads the changes back.
    """
    work = fresh_work_dir(spark, "refresh_relatives")
    outputs = [f"{work}/{name}" for name in ("listing", "changes", "set_aside", "malformed")]
    jobs.refresh_job(spark, table_path(data_dir, OCCURRENCES), table_path(data_dir, RELATIVE_LINES), *outputs, fmt="parquet")
    return spark.read.parquet(outputs[1])


REFRESH_RELATIVES_SQL = f"""
WITH answers_now AS (
  SELECT species, relative, level, taxon, max(relative_sightings) AS n
  FROM ({sql.relatives_sql(sql.SIGHTINGS_FROM_OCCURRENCES_SQL)}) AS r GROUP BY ALL
),
answers_before AS (
  SELECT f[1] AS species, nullif(f[2], '') AS relative, CASE WHEN f[3] <> '' THEN split_part(f[3], ' - ', 1) END AS level,
         CASE WHEN f[3] <> '' THEN substr(f[3], strpos(f[3], ' - ') + 3) END AS taxon, max(f[4]::BIGINT) AS n
  FROM ({sql.LISTING_FIELDS_SQL}) AS w GROUP BY ALL
)
SELECT coalesce(b.species, a.species) AS species, coalesce(b.relative, a.relative) AS relative, coalesce(b.level, a.level) AS level,
       coalesce(b.taxon, a.taxon) AS taxon, b.n AS sightings_before, a.n AS sightings_now,
       CASE WHEN a.n IS NOT NULL AND b.n IS NOT NULL THEN 'same'
            WHEN b.n IS NULL THEN CASE WHEN a.species IN (SELECT species FROM answers_before) THEN 'new_answer' ELSE 'new_species' END
            ELSE CASE WHEN b.species IN (SELECT species FROM answers_now) THEN 'old_answer' ELSE 'gone_species' END END AS change
FROM answers_before b FULL JOIN answers_now a
  ON a.species = b.species AND a.relative IS NOT DISTINCT FROM b.relative
 AND a.level IS NOT DISTINCT FROM b.level AND a.taxon IS NOT DISTINCT FROM b.taxon
"""


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineages of the occurrence records that are one species split by spelling."""
    return variants.name_variants(counts.species_counts(clean_sightings(load_occurrences(spark, data_dir))))
