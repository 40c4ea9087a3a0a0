"""Closest relative with the most sightings.

For a lineage *s*, the candidates are the lineages of the *pool* that share
its root taxon (kingdom) and carry a different leaf (species) name. The
answer is the candidate sharing the longest prefix with *s*, then the one
with the most sightings, then the smallest name by code point. It is
reported with its count and with the rank and name of the deepest shared
taxon; with no candidate *s* is unresolved.

Two pools are offered:

``"congeneric"`` (the default)
    Only lineages whose genus path holds two or more lineages can be chosen.
    This is what the rank-by-rank climb computes: relatives first arise
    inside multi-species genera and the higher ranks only pass them on, so a
    species of a single-species genus is never anyone's relative however
    often it was sighted.
``"all"``
    Every lineage can be chosen: the question as a biologist would ask it.

Plan (no step pairs up the members of a group or gathers a group in one
place):

1. ``counts``: one row per lineage (:func:`~cladewise.operators.counts.species_counts`).
2. Top two lineages of every genus path by (sightings desc, name asc), and
   whether the genus path holds one lineage or more. Spark runs the
   ``row_number() <= 2`` filter as a per-task group limit before the
   shuffle, so a huge genus sends at most two rows per task.
3. A lineage whose genus path holds two or more lineages always finds its
   relative there: the first of the two unless that is the lineage itself,
   then the second. One equi-join of the counts with one row per genus path
   answers all of them.
4. Only lineages alone in their genus path climb higher. Their candidates
   come from the top two *names* of every higher taxon, rolled up from step
   2: the best two names of a taxon are always among the best two of its
   genus paths, and a name's count under a taxon is its largest lineage
   count there (homonyms are not added). Each such lineage meets one small
   row per ancestor taxon and keeps the deepest candidate.

Both joins split hot keys (a genus or a kingdom holding a large share of
the lineages) across tasks with :func:`~cladewise.operators.skew.skew_join`:
by default through adaptive execution, which also broadcasts a small side
once its measured size is known, or by explicit salting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cladewise.functions.lineage import level_name, prefix_keys, taxon_at
from cladewise.operators.skew import DEFAULT_MAX_SHARE, skew_join
from cladewise.schema import LINEAGE_RANKS, split_ranks

POOLS = ("congeneric", "all")
# Type of a candidate answer; ordering by its first field makes max() pick the deepest.
_CANDIDATE_TYPE = "struct<depth:int,name:string,sightings:bigint>"


def top_candidates(
    counts: DataFrame,
    ranks: Sequence[str] = LINEAGE_RANKS,
    pool: str = "congeneric",
    min_depth: int = 1,
) -> DataFrame:
    """The two most-sighted leaf names of every taxon, among the pool's lineages.

    Columns: ``depth`` (1 = root, ``len(ranks) - 1`` = genus), ``prefix``
    (array of the taxon's path), ``position`` (1 or 2; only 1 when the taxon
    holds one name), the leaf name and ``sightings`` (the name's largest
    lineage count under the taxon).
    """
    parents, leaf = split_ranks(ranks)
    _check_pool(pool)
    return _top_names(_pool_rows(_genus_top(counts, parents, leaf), (pool,)), parents, leaf, min_depth).drop("_pool")


def closest_relatives(
    counts: DataFrame,
    ranks: Sequence[str] = LINEAGE_RANKS,
    pool: str = "congeneric",
    up_to: str | None = None,
    keep_sightings: bool = False,
    skew: str = "adaptive",
    max_share: float = DEFAULT_MAX_SHARE,
) -> DataFrame:
    """Each lineage's most-sighted relative at the nearest shared rank.

    ``counts`` has one row per distinct lineage: the rank columns and
    ``sightings``, which may be zero; a missing name or count stops the job.
    ``up_to`` names the highest rank searched (default: the
    root), which gives the answer after the genus step alone, after the
    family step, and so on. One row per lineage: the rank columns,
    ``relative``, ``level`` (rank name of the deepest shared taxon),
    ``taxon`` (the lineage's own name at that rank) and
    ``relative_sightings``; unresolved lineages have nulls and ``0``. With
    ``keep_sightings`` the lineage's own count is kept as ``sightings``.
    ``skew`` and ``max_share`` choose how hot join keys are split across
    tasks (see :func:`~cladewise.operators.skew.skew_join`).
    """
    parents, leaf = split_ranks(ranks)
    _check_pool(pool)
    best = _lineage_answers(counts, parents, leaf, pool, _min_depth(parents, up_to), None, skew, max_share)
    out = _answer_columns(best, parents, ranks, "_best")
    return out if keep_sightings else out.drop("sightings")


def lone_relatives(
    counts: DataFrame,
    ranks: Sequence[str] = LINEAGE_RANKS,
    pools: Sequence[str] = ("congeneric",),
) -> DataFrame:
    """The answers of the lineages alone in their genus path, under each of the ``pools``.

    All other lineages find their relative at genus, whatever the pool. So
    reports on levels, unresolved lineages and differences between the pools
    need only this climb. One row per such lineage: the rank columns,
    ``sightings``, and for each pool a struct of ``relative``, ``level`` and
    ``relative_sightings`` under the pool's name (nulls and ``0`` when unresolved).
    """
    parents, leaf = split_ranks(ranks)
    for pool in pools:
        _check_pool(pool)
    genus_top = _genus_top(checked_counts(counts, ranks), parents, leaf)
    candidates = _climb(genus_top, parents, leaf, pools, 1)
    best = candidates.groupBy(*ranks, "sightings").agg(*[F.max(pool).alias(pool) for pool in pools])
    return best.select(
        *ranks,
        "sightings",
        *[
            F.struct(
                F.col(pool)["name"].alias("relative"),
                level_name(parents, F.col(pool)["depth"]).alias("level"),
                F.coalesce(F.col(pool)["sightings"], F.lit(0)).cast("bigint").alias("relative_sightings"),
            ).alias(pool)
            for pool in pools
        ],
    )


def relatives_by_step(
    counts: DataFrame,
    ranks: Sequence[str] = LINEAGE_RANKS,
    pool: str = "congeneric",
    skew: str = "adaptive",
    max_share: float = DEFAULT_MAX_SHARE,
) -> DataFrame:
    """The climb made visible: each lineage's answer after every rank step.

    One row per lineage and step, ``step`` being the rank searched last
    (genus first, root last). A lineage resolved at one step keeps its
    answer at every later step, and the root step equals
    :func:`closest_relatives`. All steps come from one set of per-taxon
    candidates and one aggregation per lineage.
    """
    parents, leaf = split_ranks(ranks)
    _check_pool(pool)
    depths = list(range(len(parents), 0, -1))
    per_step = _lineage_answers(counts, parents, leaf, pool, 1, depths, skew, max_share)
    steps = F.array(
        *[F.struct(F.lit(parents[d - 1]).alias("step"), F.col(f"_s{d}").alias("_best")) for d in depths]
    )
    exploded = per_step.select(*ranks, F.inline(steps))
    answered = _answer_columns(exploded, parents, ranks, "_best", extra=["step"])
    return answered.select("step", *ranks, "relative", "level", "taxon", "relative_sightings")


# --------------------------------------------------------------------------
# Plan pieces


def _check_pool(pool: str) -> None:
    if pool not in POOLS:
        raise ValueError(f"pool must be one of {POOLS}, got {pool!r}")


def _min_depth(parents: Sequence[str], up_to: str | None) -> int:
    if up_to is None:
        return 1
    if up_to not in parents:
        raise ValueError(f"up_to must be one of {list(parents)}, got {up_to!r}")
    return list(parents).index(up_to) + 1


def checked_counts(counts: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """The counts, stopping the job at a lineage with a missing name or without a count of zero or more.

    The checks leave no nullable rank and use the count. So a join adds no
    null tests to one branch of a plan only, and no branch drops the count:
    Spark runs the scan and shuffle of the raw sightings once and reuses them.
    """
    fault = F.raise_error(F.lit("a lineage needs a name at every rank and a count of zero or more"))
    named = counts.select(*[F.coalesce(F.col(r), fault.cast("string"), F.lit("")).alias(r) for r in ranks], "sightings")
    return named.filter(F.when(F.col("sightings") >= 0, F.lit(True)).otherwise(fault.cast("boolean")))


def _genus_top(counts: DataFrame, parents: Sequence[str], leaf: str) -> DataFrame:
    """The top two lineages of every genus path, with ``_pos`` (1, 2) and ``_size``.

    ``_size`` is 1 for a genus path holding a single lineage and 2 when it
    holds two or more. The second window shares the first one's
    partitioning and ordering, so it adds no shuffle.
    """
    rank_in_genus = Window.partitionBy(*parents).orderBy(F.col("sightings").desc(), F.col(leaf).asc())
    return (
        counts.select(*parents, leaf, "sightings", F.row_number().over(rank_in_genus).alias("_pos"))
        .filter(F.col("_pos") <= 2)
        .withColumn("_size", F.max("_pos").over(Window.partitionBy(*parents)))
    )


def _pool_rows(genus_top: DataFrame, pools: Sequence[str]) -> DataFrame:
    """The rows of :func:`_genus_top` that may be chosen as relatives, once for each of the ``pools``."""
    per_pool = genus_top.withColumn("_pool", F.explode(F.array(*[F.lit(pool) for pool in pools])))
    return per_pool.filter((F.col("_pool") == "all") | (F.col("_size") == 2))


def _top_names(
    genus_top: DataFrame,
    parents: Sequence[str],
    leaf: str,
    min_depth: int,
    max_depth: int | None = None,
) -> DataFrame:
    """Roll each pool's genus-path top two up to every taxon at depths ``min_depth`` to ``max_depth``."""
    per_name = (
        genus_top.select("_pool", F.inline(prefix_keys(parents, min_depth, max_depth)), leaf, "sightings")
        .groupBy("_pool", "depth", "prefix", leaf)
        .agg(F.max("sightings").alias("sightings"))
    )
    rank_in_taxon = Window.partitionBy("_pool", "depth", "prefix").orderBy(F.col("sightings").desc(), F.col(leaf).asc())
    return (
        per_name.select(
            "_pool",
            F.col("depth").cast("int").alias("depth"),
            "prefix",
            F.row_number().over(rank_in_taxon).alias("position"),
            leaf,
            "sightings",
        )
        .filter(F.col("position") <= 2)
    )


def _best_two(leaf: str, first: Column, second: Column) -> Column:
    """Of a group, the names where ``first`` and ``second`` hold, with their counts."""
    pair = F.struct(F.col(leaf).alias("name"), F.col("sightings").alias("sightings"))
    return F.struct(F.max(F.when(first, pair)).alias("first"), F.max(F.when(second, pair)).alias("second"))


def _other_than(leaf: str, two: str) -> Column:
    """The first of the best two unless it is the lineage's own name."""
    return F.when(F.col(two)["first"]["name"] != F.col(leaf), F.col(two)["first"]).otherwise(F.col(two)["second"])


def _candidate(depth: Column, chosen: Column) -> Column:
    """``struct(depth, name, sightings)``; ordering by the first field makes ``max`` pick the deepest."""
    return F.when(
        chosen.isNotNull(),
        F.struct(
            depth.cast("int").alias("depth"),
            chosen.getField("name").alias("name"),
            chosen.getField("sightings").alias("sightings"),
        ),
    )


def _climb(
    genus_top: DataFrame,
    parents: Sequence[str],
    leaf: str,
    pools: Sequence[str],
    min_depth: int,
    skew: str = "adaptive",
    max_share: float = DEFAULT_MAX_SHARE,
) -> DataFrame:
    """The candidates above genus of every lineage alone in its genus path.

    One row per such lineage and ancestor taxon, with a candidate struct for
    each pool under its name. All pools share one roll-up and one join.
    """
    ranks, highest = [*parents, leaf], len(parents) - 1
    names = _top_names(_pool_rows(genus_top, pools), parents, leaf, min_depth, highest)
    at = lambda pool, position: (F.col("_pool") == pool) & (F.col("position") == position)
    taxa = names.groupBy("depth", "prefix").agg(*[_best_two(leaf, at(pool, 1), at(pool, 2)).alias(pool) for pool in pools])
    alone = genus_top.filter(F.col("_size") == 1)
    keys = alone.select(*ranks, "sightings", F.inline(prefix_keys(parents, min_depth, highest)))
    joined = skew_join(keys, taxa, ["depth", "prefix"], "left", skew, max_share)
    return joined.select(*ranks, "sightings", *[_candidate(F.col("depth"), _other_than(leaf, pool)).alias(pool) for pool in pools])


def _lineage_answers(
    counts: DataFrame,
    parents: Sequence[str],
    leaf: str,
    pool: str,
    min_depth: int,
    steps: Sequence[int] | None,
    skew: str = "adaptive",
    max_share: float = DEFAULT_MAX_SHARE,
) -> DataFrame:
    """One row per lineage: the rank columns, ``sightings`` and the answer struct(s).

    With ``steps=None`` the answer is ``_best``; otherwise one column
    ``_s<d>`` per minimum depth ``d`` in ``steps``. Both joins split hot
    keys (a genus holding a large share of the lineages, a kingdom holding
    most single-lineage genera) across several tasks, by the ``skew``
    method of :func:`~cladewise.operators.skew.skew_join`.
    """
    ranks = [*parents, leaf]
    genus_depth = len(parents)
    counts = checked_counts(counts, ranks)
    genus_top = _genus_top(counts, parents, leaf)

    def finish(df: DataFrame, cand: Column) -> DataFrame:
        if steps is None:
            return df.select(*ranks, "sightings", cand.alias("_best"))
        return df.select(*ranks, "sightings", *[F.when(cand.getField("depth") >= d, cand).alias(f"_s{d}")
                                                for d in steps])

    # Lineages of genus paths with two or more lineages: answered inside the genus.
    genus_pairs = genus_top.filter(F.col("_size") == 2).groupBy(*parents).agg(
        _best_two(leaf, F.col("_pos") == 1, F.col("_pos") == 2).alias("_two")
    )
    members = skew_join(counts, genus_pairs, parents, "inner", skew, max_share)
    in_genus = finish(members, _candidate(F.lit(genus_depth), _other_than(leaf, "_two")))

    # Lineages alone in their genus path climb to the higher taxa.
    if min_depth >= genus_depth:
        alone = genus_top.filter(F.col("_size") == 1).select(*ranks, "sightings")
        climbed = finish(alone, F.lit(None).cast(_CANDIDATE_TYPE))
        return in_genus.unionByName(climbed)
    joined = _climb(genus_top, parents, leaf, (pool,), min_depth, skew, max_share)
    cand = F.col(pool)
    if steps is None:
        aggs = [F.max(cand).alias("_best")]
    else:
        aggs = [F.max(F.when(cand["depth"] >= d, cand)).alias(f"_s{d}") for d in steps]
    climbed = joined.groupBy(*ranks, "sightings").agg(*aggs)
    return in_genus.unionByName(climbed)


def _answer_columns(
    df: DataFrame,
    parents: Sequence[str],
    ranks: Sequence[str],
    best: str,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Turn a ``(depth, name, sightings)`` struct into the relatives columns."""
    depth: Column = F.col(f"{best}.depth")
    keep = [c for c in df.columns if c not in (best, *ranks, *extra)]
    return df.select(
        *extra,
        *ranks,
        F.col(f"{best}.name").alias("relative"),
        level_name(parents, depth).alias("level"),
        taxon_at(parents, depth).alias("taxon"),
        F.coalesce(F.col(f"{best}.sightings"), F.lit(0)).cast("bigint").alias("relative_sightings"),
        *keep,
    )
