"""Sighting counts and roll-ups of the taxonomy.

Counting is the only step whose input grows with the raw data; everything
after it works on one row per distinct lineage. All aggregates here are
plain ``groupBy`` aggregations, which Spark runs as a partial aggregate in
every task followed by a final one after the shuffle, so a lineage holding a
large share of all rows is reduced to one row per task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cladewise.functions.lineage import all_present, prefix_keys
from cladewise.schema import LINEAGE_RANKS, split_ranks


def species_counts(sightings: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """One row per distinct lineage with ``sightings`` = rows equal to it."""
    return sightings.groupBy(*ranks).agg(F.count(F.lit(1)).alias("sightings"))


def taxon_totals(counts: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Sightings, lineages and distinct leaf names under every taxon, root to genus.

    ``counts`` is the output of :func:`species_counts`. Each lineage is
    exploded into its ancestor taxa; the distinct-name count is computed in
    two plain aggregations (per taxon and name, then per taxon) so that both
    levels combine partially and a very large taxon never gathers its names
    in one place.
    """
    parents, leaf = split_ranks(ranks)
    per_name = (
        counts.select(F.inline(prefix_keys(parents)), F.col(leaf), F.col("sightings"))
        .groupBy("depth", "prefix", leaf)
        .agg(F.sum("sightings").alias("sightings"), F.count(F.lit(1)).alias("lineages"))
    )
    return per_name.groupBy("depth", "prefix").agg(
        F.sum("sightings").alias("sightings"),
        F.sum("lineages").alias("lineages"),
        F.count(F.lit(1)).alias("species_names"),
    )


def homonyms(counts: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Leaf names shared by two or more lineages, with lineage and sighting totals."""
    _, leaf = split_ranks(ranks)
    return (
        counts.groupBy(leaf)
        .agg(F.count(F.lit(1)).alias("lineages"), F.sum("sightings").alias("sightings"))
        .filter(F.col("lineages") >= 2)
    )


def monotypic_genera(counts: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Parent paths (genus paths) holding exactly one lineage, with that lineage.

    Under the default rule their species are never offered to anyone as a
    relative. ``max`` of a single-row group is that row, so the lineage is
    carried through the aggregate without a join back.
    """
    parents, leaf = split_ranks(ranks)
    return (
        counts.groupBy(*parents)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max(F.struct(F.col(leaf).alias(leaf), F.col("sightings").alias("sightings"))).alias("_only"),
        )
        .filter(F.col("_n") == 1)
        .select(*parents, F.col(f"_only.{leaf}").alias(leaf), F.col("_only.sightings").alias("sightings"))
    )


def top_lineages(counts: DataFrame, n: int = 20, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """The ``n`` most-sighted lineages with their position 1..n.

    Order: sightings descending, then the leaf name, then the ranks from the
    root, all ascending by code point, which makes the order total. Spark
    runs the order-and-limit as a per-task top-``n`` and one small merge.
    """
    parents, leaf = split_ranks(ranks)
    order = [F.col("sightings").desc(), F.col(leaf).asc(), *[F.col(p).asc() for p in parents]]
    top = counts.orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one partition is cheap.
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(position.alias("position"), *ranks, "sightings")


def distinct_record_counts(
    occurrences: DataFrame,
    record_id: str = "gbifid",
    ranks: Sequence[str] = LINEAGE_RANKS,
) -> DataFrame:
    """Sightings per complete lineage, counting every record id once.

    Exports can repeat a record (same id, same values). Grouping first by
    lineage *and* record id drops the repeats; that shuffle is keyed by the
    record id too, so a lineage holding a large share of the records is
    spread over many tasks, and the second, per-lineage count combines
    partially before its own shuffle.
    """
    records = (
        occurrences.filter(all_present(ranks) & F.col(record_id).isNotNull())
        .select(*ranks, record_id)
        .distinct()
    )
    return records.groupBy(*ranks).agg(F.count(F.lit(1)).alias("sightings"))


def dataset_contributions(
    occurrences: DataFrame,
    dataset: str = "datasetkey",
    ranks: Sequence[str] = LINEAGE_RANKS,
) -> DataFrame:
    """Per publishing dataset: records, complete records (sightings) and distinct lineages.

    Two aggregation levels: per (dataset, lineage), then per dataset. Both
    combine partially inside every task, so a dataset publishing most of the
    records is reduced to one row per lineage and task before it moves, and
    its distinct lineages are counted without gathering them in one place.
    """
    complete = all_present(ranks)
    per_lineage = occurrences.groupBy(dataset, *[F.when(complete, F.col(r)).alias(r) for r in ranks]).agg(
        F.count(F.lit(1)).alias("_records"),
        F.count_if(complete).alias("_sightings"),
    )
    return per_lineage.groupBy(dataset).agg(
        F.sum("_records").alias("records"),
        F.sum("_sightings").alias("sightings"),
        F.count_if(F.col("_sightings") > 0).alias("lineages"),
    )


def taxon_name_reuse(counts: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Taxon names used under two or more parent paths at the same rank.

    A genus name under two families is two genera, and a species name in two
    lineages is two species (see :func:`homonyms`); this lists such names for
    every rank below the root, with the number of parent paths and the
    sightings under them. Distinct paths are counted in two plain
    aggregations, so a name under very many paths is never gathered in one
    place.
    """
    per_path = counts.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(r).alias("rank"),
                F.col(r).alias("name"),
                F.array(*[F.col(p) for p in ranks[:i]]).alias("_path"),
                F.col("sightings").alias("sightings"),
            )
            for i, r in enumerate(ranks) if i > 0
        ]))
    ).groupBy("rank", "name", "_path").agg(F.sum("sightings").alias("sightings"))
    return (
        per_path.groupBy("rank", "name")
        .agg(F.count(F.lit(1)).alias("parent_paths"), F.sum("sightings").alias("sightings"))
        .filter(F.col("parent_paths") >= 2)
    )


def genus_peer_summary(counts: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Per parent path (genus path): lineages, ordered lineage pairs and peer sightings.

    The aggregate facts of pairing every lineage of a genus with every other
    one, self-pairs included, computed without making the pairs: a genus
    path of ``k`` lineages has ``k * k`` ordered pairs, and the peer counts
    over all pairs add up to ``k`` times the genus path's sightings. One
    partial-then-final aggregation, so a genus of any size stays balanced.
    """
    parents, _ = split_ranks(ranks)
    per_genus = counts.groupBy(*parents).agg(
        F.count(F.lit(1)).alias("lineages"),
        F.sum("sightings").alias("sightings"),
    )
    return per_genus.select(
        *parents,
        "lineages",
        (F.col("lineages") * F.col("lineages")).alias("ordered_pairs"),
        "sightings",
        (F.col("lineages") * F.col("sightings")).alias("peer_sightings"),
    )
