"""Reports over a relatives table or a relatives listing.

A *relatives table* is the output of
:func:`~cladewise.operators.relatives.closest_relatives`; a *relatives
listing* is its text form, one ``species<TAB>relative<TAB><level> -
<taxon><TAB>count`` line per lineage, as written by the closest-relative job
and read back by the report job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cladewise.functions.lines import (
    field,
    format_level_count,
    format_no_relative,
    format_relative_line,
    label_level,
)
from cladewise.operators.parse import well_formed_relative_fields
from cladewise.operators.relatives import POOLS, checked_counts, closest_relatives, lone_relatives
from cladewise.schema import LINEAGE_RANKS, UNRESOLVED_LEVEL
from cladewise.sources.text import LINE


def level_counts(relatives: DataFrame) -> DataFrame:
    """Lineages per rank that supplied their relative; unresolved ones count under ``None``.

    Works on a relatives table or on :func:`listing_levels` of a listing
    (anything with a nullable ``level`` column). Ranks that never occur get
    no row, and the counts add up to the input rows.
    """
    return (
        relatives.select(F.coalesce(F.col("level"), F.lit(UNRESOLVED_LEVEL)).alias("level"))
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("n_species"))
    )


def lineage_level_counts(
    counts: DataFrame,
    ranks: Sequence[str] = LINEAGE_RANKS,
    pool: str = "congeneric",
    by: Sequence[str] = (),
) -> DataFrame:
    """:func:`level_counts` of the closest relatives, straight from the sighting counts.

    Every lineage first counts under genus. Those alone in their genus path,
    the only ones that climb, then move to the level where their climb ended.
    ``by`` names ranks to split the result by.
    """
    genus = F.lit(ranks[-2]).alias("level")
    ended = F.coalesce(F.col(pool)["level"], F.lit(UNRESOLVED_LEVEL)).alias("level")
    everyone = checked_counts(counts, ranks).select(*by, genus, F.lit(1).alias("n"))
    moves = F.array(F.struct(genus, F.lit(-1).alias("n")), F.struct(ended, F.lit(1).alias("n")))
    moved = lone_relatives(counts, ranks, (pool,)).select(*by, F.inline(moves))
    return everyone.unionAll(moved).groupBy(*by, "level").agg(F.sum("n").alias("n_species")).filter("n_species > 0")


def level_count_lines(level_counts_df: DataFrame) -> DataFrame:
    """Level counts as the report file prints them: one ``(level,n)`` line each."""
    return level_counts_df.select(format_level_count("level", "n_species").alias(LINE))


def listing_levels(listing: DataFrame) -> DataFrame:
    """The well-formed lines of a relatives listing with their ``level`` (null when unresolved)."""
    fields = well_formed_relative_fields(listing)
    return fields.select(label_level(field(F.col("fields"), 2)).alias("level"))


def no_relatives(listing: DataFrame) -> DataFrame:
    """Well-formed listing lines without a relative, in the report's ``List(...)`` form.

    Columns ``species`` (the first field) and ``text``; repeated lines each
    give a row.
    """
    fields = well_formed_relative_fields(listing)
    f = F.col("fields")
    return fields.filter(field(f, 2) == "").select(
        field(f, 0).alias("species"), format_no_relative(f).alias("text")
    )


def relative_lines(relatives: DataFrame, leaf: str = LINEAGE_RANKS[-1]) -> DataFrame:
    """A relatives table as listing lines; the higher ranks are not written.

    Homonyms therefore give separate lines that may be identical.
    """
    return relatives.select(
        format_relative_line(leaf, "relative", "level", "taxon", "relative_sightings").alias(LINE)
    )


def unresolved_lineages(counts: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS, pool: str = "congeneric") -> DataFrame:
    """Lineages that find no relative at any rank, with their own sighting counts."""
    return lone_relatives(counts, ranks, (pool,)).filter(F.col(pool)["level"].isNull()).select(*ranks, "sightings")


def relative_popularity(relatives: DataFrame, genus_level: str = LINEAGE_RANKS[-2]) -> DataFrame:
    """How many lineages take each name as their relative, and how many of them at genus."""
    return (
        relatives.filter(F.col("relative").isNotNull())
        .groupBy("relative")
        .agg(
            F.count(F.lit(1)).alias("n_species"),
            F.count_if(F.col("level") == genus_level).alias("nearest"),
        )
    )


def pool_differences(counts: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Lineages whose answer differs between the two pools, both answers side by side.

    Two answers differ when relative, level or count differ, nulls comparing
    equal to nulls. The pools always agree at genus, so only the lineages
    alone in their genus path are looked at, once for both pools.
    """
    differ = ~F.col("congeneric").eqNullSafe(F.col("all"))
    answers = [
        F.col(pool)[name].alias(f"{name}_{pool}") for pool in POOLS for name in ("relative", "level", "relative_sightings")
    ]
    return lone_relatives(counts, ranks, POOLS).filter(differ).select(*ranks, *answers)


def relative_stability(
    sightings: DataFrame,
    dataset: str = "datasetkey",
    ranks: Sequence[str] = LINEAGE_RANKS,
    pool: str = "congeneric",
) -> DataFrame:
    """Whether each lineage's closest relative changes without the largest publishing dataset.

    ``sightings`` holds the rank columns and the ``dataset`` column of every
    complete record. The records are counted once per (dataset, lineage), a
    key that spreads even a dataset holding most records over many tasks.
    From that one table come the largest dataset (most sightings, then the
    smallest key, as a scalar subquery), the full counts and the counts
    without that dataset, and the closest relatives of both. One row per
    lineage of the full data: its answer, the answer without the dataset
    (nulls when the lineage has no other sightings, or no relative), the
    dataset left out, and ``changed`` when relative or level differ.
    """
    ranks = list(ranks)
    per_dataset = sightings.groupBy(dataset, *ranks).agg(F.count(F.lit(1)).alias("_n"))
    left_out = (
        per_dataset.groupBy(dataset)
        .agg(F.sum("_n").alias("_total"))
        .orderBy(F.col("_total").desc(), F.col(dataset).asc())
        .limit(1)
        .select(dataset)
        .scalar()
    )
    full = per_dataset.groupBy(*ranks).agg(F.sum("_n").alias("sightings"))
    kept = per_dataset.filter(~F.col(dataset).eqNullSafe(left_out))
    reduced = kept.groupBy(*ranks).agg(F.sum("_n").alias("sightings"))
    with_all = closest_relatives(full, ranks, pool=pool).select(*ranks, "relative", "level")
    without = closest_relatives(reduced, ranks, pool=pool).select(
        *ranks, F.col("relative").alias("relative_without"), F.col("level").alias("level_without")
    )
    changed = ~(
        F.col("relative").eqNullSafe(F.col("relative_without"))
        & F.col("level").eqNullSafe(F.col("level_without"))
    )
    return with_all.join(without, on=ranks, how="left").select(
        *ranks, "relative", "level", "relative_without", "level_without",
        left_out.alias(dataset), changed.alias("changed"),
    )


def kingdom_resolution_summary(
    counts: DataFrame,
    ranks: Sequence[str] = LINEAGE_RANKS,
) -> DataFrame:
    """Per root taxon (kingdom): lineages, sightings and where their relatives come from.

    ``at_genus``, ``above_genus`` and ``unresolved`` count lineages under the
    default rule; ``above_genus_all`` and ``unresolved_all`` under the
    all-lineages rule (the two rules always agree at genus). Only lineages
    alone in their genus path climb, once for both rules.
    """
    root = ranks[0]
    total = checked_counts(counts, ranks).groupBy(root).agg(F.count(F.lit(1)).alias("lineages"), F.sum("sightings").alias("sightings"))
    found = {pool: F.col(pool)["level"].isNotNull() for pool in POOLS}
    climbed = lone_relatives(counts, ranks, POOLS).groupBy(root).agg(
        F.count(F.lit(1)).alias("alone"),
        F.count_if(found["congeneric"]).alias("above_genus"),
        F.count_if(~found["congeneric"]).alias("unresolved"),
        F.count_if(found["all"]).alias("above_genus_all"),
        F.count_if(~found["all"]).alias("unresolved_all"),
    )
    return total.join(climbed, root, "left").fillna(0).select(
        root,
        "lineages",
        "sightings",
        (F.col("lineages") - F.col("alone")).alias("at_genus"),
        "above_genus",
        "unresolved",
        "above_genus_all",
        "unresolved_all",
    )


def relative_changes(earlier: DataFrame, relatives: DataFrame, leaf: str = LINEAGE_RANKS[-1]) -> DataFrame:
    """How the answers of an earlier listing differ from a new relatives table.

    ``earlier`` has the columns of
    :func:`~cladewise.operators.parse.parse_relative_lines`. One row per
    distinct answer of either side, with its largest count on each side and
    ``change``: ``same``, ``new_species`` or ``new_answer`` for answers that
    are only new, ``gone_species`` or ``old_answer`` for those only earlier.
    The sides are stacked and grouped, not joined, so unresolved answers with
    their nulls need no special care.
    """
    answer = [leaf, "relative", "level", "taxon"]
    count, none = F.col("relative_sightings"), F.lit(None).cast("bigint")
    stacked = earlier.select(*answer, count.alias("sightings_before"), none.alias("sightings_now")).unionByName(
        relatives.select(*answer, none.alias("sightings_before"), count.alias("sightings_now"))
    )
    answers = stacked.groupBy(*answer).agg(
        F.max("sightings_before").alias("sightings_before"), F.max("sightings_now").alias("sightings_now")
    )
    before, now = F.col("sightings_before"), F.col("sightings_now")
    same_name = Window.partitionBy(leaf)
    return answers.select(
        *answer,
        before,
        now,
        F.when(before.isNotNull() & now.isNotNull(), "same")
        .when(now.isNotNull(), F.when(F.max(before).over(same_name).isNull(), "new_species").otherwise("new_answer"))
        .otherwise(F.when(F.max(now).over(same_name).isNull(), "gone_species").otherwise("old_answer"))
        .alias("change"),
    )
