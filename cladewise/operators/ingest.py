"""Ingest: from raw occurrence records to the sightings data set.

A sighting is an occurrence record whose seven rank names are all present
(an empty string counts as present). Repeated records stay, one row each,
because repeats are what the closest-relative step counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladewise.functions.lineage import all_present
from cladewise.schema import LINEAGE_RANKS
from cladewise.sources.occurrences import read_occurrences

# Hidden file-metadata fields that give the stored position of a Parquet row.
_FILE_PATH = "_metadata.file_path"
_ROW_INDEX = "_metadata.row_index"


def project_ranks(occurrences: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Keep only the rank columns, in rank order, chosen by name; no row is dropped."""
    return occurrences.select(*[F.col(r) for r in ranks])


def clean_sightings(occurrences: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """The sightings: records with every rank present, reduced to the rank columns.

    The test is a conjunction of ``IS NOT NULL``, which Spark pushes into the
    Parquet scan, rather than ``dropna`` (one opaque predicate that is not
    pushed).
    """
    return occurrences.filter(all_present(ranks)).select(*[F.col(r) for r in ranks])


def sample_sightings(
    occurrences: DataFrame,
    n: int = 1000,
    ranks: Sequence[str] = LINEAGE_RANKS,
) -> DataFrame:
    """The first ``n`` sightings in file order: files by path, rows as stored.

    The order comes from the Parquet scan's hidden ``_metadata`` fields, so the
    sample is deterministic however the files are split into tasks. Spark
    runs ``orderBy(...).limit(n)`` as a per-task top-``n`` followed by one
    merge of at most ``n`` rows per task, so no task ever holds more than
    ``n`` rows beyond its input. ``occurrences`` must come straight from a
    Parquet scan for the metadata fields to exist.
    """
    positioned = occurrences.select(
        *[F.col(r) for r in ranks],
        F.col(_FILE_PATH).alias("_file"),
        F.col(_ROW_INDEX).alias("_row"),
    )
    return (
        positioned.filter(all_present(ranks))
        .orderBy("_file", "_row")
        .limit(n)
        .select(*[F.col(r) for r in ranks])
    )


def sample_first_files(spark: SparkSession, path: str | list[str], n: int = 1000) -> DataFrame:
    """The first ``n`` sightings in file order, reading only as many files as needed.

    Files are taken in path order, doubling the number read until the prefix
    holds ``n`` sightings (usually the first file does), so sampling an
    archive of any size reads a handful of files instead of the whole
    archive. The result equals :func:`sample_sightings` over all files.
    """
    occurrences = read_occurrences(spark, path)
    # The metadata column writes paths without a host as file:/..., the list as file:///...
    files = sorted(file.replace(":///", ":/", 1) for file in occurrences.inputFiles())
    if not files:
        return sample_sightings(occurrences, n)
    take = 1
    while True:
        # Spark skips the other files. Opening these by name would fail on encoded names and lose
        # the columns that folder names hold.
        prefix = occurrences.filter(F.col(_FILE_PATH).isin(files[:take]))
        if take >= len(files) or clean_sightings(prefix).limit(n).count() >= n:
            return sample_sightings(prefix, n)
        take = min(len(files), take * 2)


def null_rank_summary(occurrences: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Per rank, how many records lack it and how many are dropped first because of it.

    ``first_null_rows`` counts records where the rank is the first null one
    going down from the root, so it adds up over ranks to the records that
    :func:`clean_sightings` drops. One global aggregate: every task reduces its
    rows to fourteen counters before a single tiny merge.
    """
    aggs = []
    for i, r in enumerate(ranks):
        aggs.append(F.count_if(F.col(r).isNull()).alias(f"n{i}"))
        first = F.col(r).isNull()
        if i:
            first = first & all_present(ranks[:i])
        aggs.append(F.count_if(first).alias(f"f{i}"))
    totals = occurrences.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("rank"),
                F.col(f"n{i}").alias("null_rows"),
                F.col(f"f{i}").alias("first_null_rows"),
            )
            for i, r in enumerate(ranks)
        ]
    )
    return totals.select(F.inline(rows))
