"""Joins that stay balanced when one key holds a large share of the rows.

Attaching a group's summary to every member of the group is a join on the
group key. When one key holds, say, a third of all rows, a plain shuffle
join sends that third to one task. :func:`skew_join` offers two remedies.

``method="adaptive"`` (the default)
    Join on one combined key (a struct of the key columns). The summary side
    is usually built by an aggregate or window over the same columns and is
    already partitioned by them; the combined key does not match that
    partitioning, so Spark shuffles both sides right below the join. That is
    where adaptive execution measures the partitions, splits a skewed one
    into several tasks (``spark.sql.adaptive.skewJoin.enabled``) and turns
    the join into a broadcast join when the summary side is small. Cost: one
    shuffle of the small side.
``method="salt"``
    :func:`salted_join`, which splits hot keys explicitly and works without
    adaptive execution:

    1. count the left side's rows per key (a partial aggregate, so the count
       itself is balanced) and keep the keys holding more than ``max_share``
       of all rows. At most ``1 / max_share`` keys can do so, so this table
       has a proven size bound and is broadcast;
    2. give every left row of a hot key a split number from a hash of the
       whole row. The hash is deterministic, so a task rerun after a lost
       executor makes the same split;
    3. repeat the right side's rows of a hot key once per split, and join on
       the key plus the split number.

    Each split of a hot key then holds about ``max_share`` of the rows, and
    the right side grows by at most about ``2 / max_share`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default largest share of the left rows one join task should receive.
DEFAULT_MAX_SHARE = 1.0 / 1024

_SPLITS = "_splits"
_SALT = "_salt"
_KEY = "_join_key"
METHODS = ("adaptive", "salt")


def hot_keys(df: DataFrame, keys: Sequence[str], max_share: float = DEFAULT_MAX_SHARE) -> DataFrame:
    """Keys holding more than ``max_share`` of the rows, with the number of splits each needs.

    The result has at most ``1 / max_share`` rows, whatever the data size.
    """
    if not 0 < max_share < 1:
        raise ValueError("max_share must be in (0, 1)")
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    budget = sizes.select(F.sum("_rows")).scalar() * F.lit(max_share)
    return sizes.filter(F.col("_rows") > budget).select(
        *keys, F.ceil(F.col("_rows") / budget).cast("int").alias(_SPLITS)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_share: float = DEFAULT_MAX_SHARE,
) -> DataFrame:
    """``left.join(right, on, how)`` with the hot keys of ``left`` split across tasks.

    Meant for a right side with few rows per key (a per-group summary). The
    result equals the plain join, row for row.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    on = list(on)
    hot = F.broadcast(hot_keys(left, on, max_share))
    splits = F.coalesce(F.col(_SPLITS), F.lit(1))
    salted_left = left.join(hot, on=on, how="left").withColumn(
        _SALT, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), splits).cast("int")
    ).drop(_SPLITS)
    salted_right = right.join(hot, on=on, how="left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), splits - 1))
    ).drop(_SPLITS)
    return salted_left.join(salted_right, on=[*on, _SALT], how=how).drop(_SALT)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    method: str = "adaptive",
    max_share: float = DEFAULT_MAX_SHARE,
) -> DataFrame:
    """``left.join(right, on, how)`` that stays balanced when ``left`` has hot keys.

    Meant for a right side with few rows per key (a per-group summary). The
    result equals the plain join, row for row, with the ``on`` columns taken
    from ``left``.
    """
    if method == "salt":
        return salted_join(left, right, on, how, max_share)
    if method != "adaptive":
        raise ValueError(f"method must be one of {METHODS}, got {method!r}")
    on = list(on)
    key = F.struct(*[F.col(c) for c in on])
    keyed_right = right.withColumn(_KEY, key).drop(*on)
    return left.withColumn(_KEY, key).join(keyed_right, on=_KEY, how=how).drop(_KEY)
