"""Column expressions over a lineage: prefixes, depths and rank labels.

A taxon at depth ``d`` is the array of a lineage's first ``d`` names. Keeping
the prefix as an array (rather than a joined string) means two different
paths can never collide, whatever characters the names hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefix(parents: Sequence[str], depth: int | Column) -> Column:
    """The first ``depth`` parent names of the current row, as an array."""
    return F.slice(F.array(*[F.col(c) for c in parents]), 1, depth)


def prefix_keys(parents: Sequence[str], min_depth: int = 1, max_depth: int | None = None) -> Column:
    """One ``struct(depth, prefix)`` per ancestor taxon, deepest last.

    Exploding this column turns a lineage into one row per ancestor taxon at
    depths ``min_depth`` to ``max_depth`` (default ``len(parents)``).
    """
    depths = range(min_depth, (max_depth or len(parents)) + 1)
    return F.array(
        *[F.struct(F.lit(d).alias("depth"), prefix(parents, d).alias("prefix")) for d in depths]
    )


def level_name(parents: Sequence[str], depth: Column | str) -> Column:
    """Rank name of a depth: ``genus`` for 6 down to ``kingdom`` for 1 (null for null)."""
    depth = F.col(depth) if isinstance(depth, str) else depth
    return F.get(F.array(*[F.lit(c) for c in parents]), depth - 1)


def taxon_at(parents: Sequence[str], depth: Column | str) -> Column:
    """The current row's own name at the rank of ``depth`` (null for null)."""
    depth = F.col(depth) if isinstance(depth, str) else depth
    return F.get(F.array(*[F.col(c) for c in parents]), depth - 1)


def all_present(columns: Sequence[str]) -> Column:
    """True when none of the columns is null; an empty string counts as present.

    Written as a conjunction of ``IS NOT NULL`` so the Parquet scan receives
    each test as a pushed filter.
    """
    cond = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond
