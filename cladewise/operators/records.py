"""Operators over single occurrence records: curation, the occurrence cube and country profiles.

Exports can repeat a record. Rows with one record id are copies of each other
and count once here, unlike in the sightings that choose closest relatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cladewise.functions.lineage import all_present, prefix_keys
from cladewise.operators.skew import skew_join
from cladewise.schema import LINEAGE_RANKS, split_ranks

RECORD_ID = "gbifid"


def is_absence(status: str = "occurrencestatus") -> Column:
    """True for records of a species that was looked for and not found."""
    return F.col(status).eqNullSafe("ABSENT")


def curate_records(occurrences: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Every record once, with missing ranks filled in where only one lineage fits.

    A record with a species but another rank missing takes the values of the one complete lineage
    that equals it in every rank it has. Absences are no evidence for that.

    Columns: the record id, the ranks, ``recovered`` (a rank was filled in) and ``reason``, null for
    records fit for counting, else ``absent``, ``no species``, ``no match`` or ``several matches``.

    Records and lineages meet on the ranks present, so lineages sharing only a species name are
    never paired. Each lineage is listed once for each set of missing ranks that occurs: a handful
    as a rule, and fewer than 64 with seven ranks.
    """
    _, leaf = split_ranks(ranks)
    records = occurrences.select(RECORD_ID, *ranks, is_absence().alias("_absent")).distinct()
    complete = all_present(ranks)
    missing = F.array(*[F.col(r).isNull() for r in ranks])
    partial = ~F.col("_absent") & ~complete & F.col(leaf).isNotNull()

    gaps = records.filter(partial).agg(F.collect_set(missing)).scalar()
    lineages = records.filter(~F.col("_absent") & complete).select(*ranks).distinct()
    known = [F.when(~F.get("_gaps", F.lit(i)), F.col(r)).alias(r) for i, r in enumerate(ranks)]
    fits = (
        lineages.select(*ranks, F.explode(gaps).alias("_gaps"))
        .groupBy(F.struct(*known).alias("_known"))
        .agg(F.count(F.lit(1)).alias("_fits"), F.min(F.struct(*ranks)).alias("_full"))
    )
    matched = skew_join(records.filter(partial).withColumn("_known", F.struct(*ranks)), fits, ["_known"], "left")
    one = F.coalesce(F.col("_fits") == 1, F.lit(False))
    filled = matched.select(
        RECORD_ID,
        *[F.when(one, F.col("_full")[r]).otherwise(F.col(r)).alias(r) for r in ranks],
        one.alias("recovered"),
        F.when(F.col("_fits").isNull(), "no match").when(F.col("_fits") > 1, "several matches").alias("reason"),
    )
    others = records.filter(~partial).select(
        RECORD_ID,
        *ranks,
        F.lit(False).alias("recovered"),
        F.when(F.col("_absent"), "absent").when(~complete, "no species").alias("reason"),
    )
    return others.unionByName(filled)


def species_cube(occurrences: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS, family: str = "family") -> DataFrame:
    """Sightings per lineage, year and one-degree cell, with those of its whole family as effort.

    Records without a year or valid coordinates, absences and incomplete lineages are left out.
    The family totals add up the finished counts: one row per species of a family seen in one
    cell and year, never single records.
    """
    lat, lon = F.col("decimallatitude"), F.col("decimallongitude")
    cube = ["year", "cell_lat", "cell_lon"]
    placed = occurrences.filter(
        all_present([*ranks, "year"]) & lat.between(-90, 90) & lon.between(-180, 180) & ~is_absence()
    ).select(RECORD_ID, *ranks, "year", F.floor(lat).cast("int").alias("cell_lat"), F.floor(lon).cast("int").alias("cell_lon"))
    same_family = Window.partitionBy(*cube, *ranks[: list(ranks).index(family) + 1])
    return (
        placed.distinct()
        .groupBy(*ranks, *cube)
        .agg(F.count(F.lit(1)).alias("sightings"))
        .withColumn("family_sightings", F.sum("sightings").over(same_family))
    )


def country_diversity(occurrences: DataFrame, country: str = "countrycode", ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Richness, diversity and taxonomic distinctness of each country's sightings.

    ``shannon`` is the entropy of the sightings over lineages, ``chao1`` the richness estimated
    from the lineages seen once and twice. ``distinctness`` is the mean distance over all pairs of
    lineages: 1 within a genus, one more for every rank further up, null for a single lineage.

    No pairs are made. A pair is closer by one for every taxon that holds both, so the distances
    follow from the number of lineages in each taxon.
    """
    parents, _ = split_ranks(ranks)
    n = F.col("_n")
    seen = occurrences.filter(all_present([country, *ranks]) & ~is_absence()).select(RECORD_ID, country, *ranks).distinct()
    genera = (
        seen.groupBy(country, *ranks)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(country, *parents)
        .agg(
            F.sum(n).alias("sightings"),
            F.count(F.lit(1)).alias("lineages"),
            F.sum(n * F.log(n)).alias("_n_log_n"),
            F.count_if(n == 1).alias("_once"),
            F.count_if(n == 2).alias("_twice"),
        )
    )
    totals = ["sightings", "lineages", "_n_log_n", "_once", "_twice"]
    taxa = genera.select(country, F.inline(prefix_keys(parents)), *totals).groupBy(country, "depth", "prefix").agg(*[F.sum(t).alias(t) for t in totals])
    k = F.col("lineages")
    # Every lineage is in exactly one taxon of the first rank.
    whole = taxa.groupBy(country).agg(
        F.sum(k * (k - 1) / 2).alias("_shared"), *[F.sum(F.when(F.col("depth") == 1, F.col(t))).alias(t) for t in totals]
    )
    once, twice = F.col("_once"), F.col("_twice")
    return whole.select(
        country,
        "sightings",
        "lineages",
        (F.log("sightings") - F.col("_n_log_n") / F.col("sightings")).alias("shannon"),
        (k + once * (once - 1) / (2 * (twice + 1))).alias("chao1"),
        F.when(k > 1, len(ranks) - F.col("_shared") / (k * (k - 1) / 2)).alias("distinctness"),
    )


def species_trends(occurrences: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS, family: str = "family") -> DataFrame:
    """Each lineage's share of its family's sightings, and the yearly change of that share.

    The change is the slope of the least-squares line through all sightings of the family, 1 for those of
    the lineage and 0 for others, over their years. It follows from a few sums, so sightings are read
    once and counted by lineage and year. Null where a family was seen in one year only.

    Columns: the ranks, ``sightings``, ``share`` and ``trend``.
    """
    seen = occurrences.filter(all_present([*ranks, "year"]) & ~is_absence()).select(RECORD_ID, *ranks, "year").distinct()
    n, year = F.col("_n"), F.col("year") - 2000  # small numbers keep the sums exact
    yearly = seen.groupBy(*ranks, "year").agg(F.count(F.lit(1)).alias("_n"))
    lineages = yearly.groupBy(*ranks).agg(F.sum(n).alias("sightings"), F.sum(n * year).alias("_years"), F.sum(n * year * year).alias("_squares"))
    whole = lambda name: F.sum(name).over(Window.partitionBy(*ranks[: list(ranks).index(family) + 1])).cast("double")
    total, years, squares = whole("sightings"), whole("_years"), whole("_squares")
    spread = squares - years * years / total
    return lineages.select(
        *ranks,
        "sightings",
        (F.col("sightings") / total).alias("share"),
        F.when(spread > 1e-6, (F.col("_years") - F.col("sightings") * years / total) / spread).alias("trend"),
    )
