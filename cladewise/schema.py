"""Names and schemas of the taxonomy data.

The taxonomy is a fixed-depth tree stored as a full path on every row. A
taxon is identified by its whole path prefix, so one genus name under two
families is two genera. Names compare exactly: no trimming, case folding or
Unicode normalisation.

Every operator takes the hierarchy columns as a parameter (``ranks``), whose
last entry is the leaf; the defaults below are the seven Linnaean ranks, but
any leaf-and-ancestors table (a product catalogue, say) fits the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

# The seven lineage columns, from the root of the tree to the leaf.
LINEAGE_RANKS: tuple[str, ...] = (
    "kingdom",
    "phylum",
    "class",
    "order",
    "family",
    "genus",
    "species",
)
PARENT_RANKS: tuple[str, ...] = LINEAGE_RANKS[:-1]
SPECIES: str = LINEAGE_RANKS[-1]

# Label of the rank-count row for lineages that found no relative.
UNRESOLVED_LEVEL = "None"

SIGHTINGS_SCHEMA = T.StructType([T.StructField(r, T.StringType(), True) for r in LINEAGE_RANKS])

COUNTS_SCHEMA = T.StructType(
    [T.StructField(r, T.StringType(), True) for r in LINEAGE_RANKS]
    + [T.StructField("sightings", T.LongType(), False)]
)

RELATIVES_SCHEMA = T.StructType(
    [T.StructField(r, T.StringType(), True) for r in LINEAGE_RANKS]
    + [
        T.StructField("relative", T.StringType(), True),
        T.StructField("level", T.StringType(), True),
        T.StructField("taxon", T.StringType(), True),
        T.StructField("relative_sightings", T.LongType(), False),
    ]
)

LEVEL_COUNTS_SCHEMA = T.StructType(
    [T.StructField("level", T.StringType(), False), T.StructField("n_species", T.LongType(), False)]
)


def split_ranks(ranks: Sequence[str]) -> tuple[list[str], str]:
    """Return ``(parent ranks, leaf rank)`` of a hierarchy, checking its shape."""
    ranks = list(ranks)
    if len(ranks) < 2:
        raise ValueError("a hierarchy needs at least one parent rank and a leaf rank")
    if len(set(ranks)) != len(ranks):
        raise ValueError(f"rank columns must be distinct: {ranks}")
    return ranks[:-1], ranks[-1]
