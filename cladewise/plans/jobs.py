"""Batch jobs from files to files: ingest, closest relative, reports, and all three in one.

Each job takes its input and output paths as arguments, so it runs the same
on a laptop and on a cluster (``hdfs://``, ``s3a://``, ``gs://`` paths).
Run them with ``python -m cladewise <job> ...`` or ``spark-submit``; see
:mod:`cladewise.__main__`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladewise.functions.lines import (
    field,
    format_level_count,
    format_no_relative,
    format_sighting_line,
    label_level,
)
from cladewise.operators.counts import species_counts
from cladewise.operators.ingest import clean_sightings, sample_first_files
from cladewise.operators.parse import (
    count_lines,
    malformed_counted_lines,
    malformed_relative_lines,
    parse_relative_lines,
    parse_sighting_lines,
    split_counted_lines,
    well_formed_relative_fields,
)
from cladewise.operators.records import curate_records
from cladewise.operators.relatives import closest_relatives
from cladewise.operators.reports import level_counts, relative_changes, relative_lines
from cladewise.schema import LINEAGE_RANKS
from cladewise.session import fresh_work_dir
from cladewise.sources.occurrences import read_occurrences
from cladewise.sources.text import LINE, read_lines, refuse_existing, reject_separators, write_lines


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return a DataFrame reading it.

    Cuts the lineage: later stages read the written table, so a lost
    executor never sends Spark back through the plan that built it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def counts_table(spark: SparkSession, counts: DataFrame, counts_out: str | None, name: str) -> DataFrame:
    """The per-lineage counts written to ``counts_out`` or a fresh folder under the checkpoint folder."""
    return materialize(counts, counts_out or os.path.join(fresh_work_dir(spark, name), "counts"))


def ingest_job(
    spark: SparkSession,
    occurrences_path: str | list[str],
    sightings_out: str,
    sample_out: str | None = None,
    sample_size: int = 1000,
    mode: str = "overwrite",
) -> None:
    """Occurrence Parquet to the sightings text file and its first-rows sample.

    Both outputs are headerless tab-separated UTF-8 lines with names written
    verbatim; earlier output is replaced. A name holding a line break would
    split a sighting in two, and a tab its fields, so either stops the job instead.
    """
    sightings = clean_sightings(read_occurrences(spark, occurrences_path))
    lines = reject_separators(sightings, LINEAGE_RANKS).select(format_sighting_line(LINEAGE_RANKS).alias(LINE))
    write_lines(lines, sightings_out, mode=mode)
    if sample_out:
        sample = sample_first_files(spark, occurrences_path, sample_size)
        sample_lines = reject_separators(sample, LINEAGE_RANKS).select(format_sighting_line(LINEAGE_RANKS).alias(LINE))
        write_lines(sample_lines, sample_out, mode=mode, single_file=True)


def closest_relative_job(
    spark: SparkSession,
    sightings_path: str | list[str],
    relatives_out: str,
    malformed_out: str | None = None,
    fmt: str = "text",
    pool: str = "congeneric",
    up_to: str | None = None,
    mode: str = "errorifexists",
    on_malformed: str = "drop",
    counts_out: str | None = None,
    skew: str = "adaptive",
) -> None:
    """Sightings text to the relatives listing (part files), quarantining malformed lines.

    The listing has one ``species<TAB>relative<TAB><level> - <taxon><TAB>count``
    line per lineage, ``species<TAB><TAB><TAB>0`` when unresolved. By default
    the job refuses to write into an existing folder. Malformed lines do not
    fail the job; with ``malformed_out`` they are written there as
    ``line<TAB>reason`` text. ``on_malformed="fail"`` stops the job at the
    first malformed line instead, naming the line and the reason. A name that holds a line break
    would break the listing, so it stops the job.

    The per-lineage counts are written as a Parquet table first (at
    ``counts_out``, or in a fresh folder under the session's checkpoint
    folder) and the relatives are computed from it, so a lost executor
    never makes Spark rescan the sightings. ``skew`` picks how hot join keys
    are split (see :func:`cladewise.operators.skew.skew_join`).
    """
    if mode == "errorifexists":
        refuse_existing(spark, relatives_out, malformed_out)
    lines = read_lines(spark, sightings_path, fmt)
    counted = count_lines(lines)
    if on_malformed == "drop":
        if malformed_out:  # both outputs come from one pass over the text
            counted = materialize(counted, os.path.join(fresh_work_dir(spark, "closest_relative_job"), "lines"))
        counts = split_counted_lines(counted)
    else:
        counts = species_counts(parse_sighting_lines(lines, on_malformed=on_malformed))
    counts = reject_separators(counts, LINEAGE_RANKS)  # lines of a Parquet table can hold line breaks
    counts = counts_table(spark, counts, counts_out, "closest_relative_job")
    relatives = closest_relatives(counts, pool=pool, up_to=up_to, skew=skew)
    write_lines(relative_lines(relatives), relatives_out, mode=mode)
    if malformed_out:
        bad = malformed_counted_lines(counted)
        write_lines(bad.select(F.concat_ws("\t", LINE, "reason").alias(LINE)), malformed_out, mode=mode)


def reports_job(
    spark: SparkSession,
    listing_path: str | list[str],
    levels_out: str,
    no_relatives_out: str,
    fmt: str = "text",
    mode: str = "errorifexists",
    single_file: bool = True,
    malformed_out: str | None = None,
) -> None:
    """Relatives listing to the two report files.

    ``levels_out`` gets one file of ``(level,n)`` lines (``None`` for the
    unresolved), at most one line per rank. ``no_relatives_out`` gets the
    ``List(species, , , 0)`` lines, as one file by default. One file means
    one writing task; with ``single_file=False`` the lines are written as
    parallel part files instead, for listings with very many unresolved
    species. The listing folder is read whole, with or without a trailing
    slash. The well-formed lines feed both outputs, so they are cached for
    the two writes and released afterwards. Lines that cannot be read go to
    ``malformed_out``, if given, as ``line<TAB>reason`` text.
    """
    if mode == "errorifexists":
        refuse_existing(spark, levels_out, no_relatives_out, malformed_out)
    lines = read_lines(spark, listing_path, fmt)
    if malformed_out:
        bad = malformed_relative_lines(lines)
        write_lines(bad.select(F.concat_ws("\t", LINE, "reason").alias(LINE)), malformed_out, mode=mode)
    fields = well_formed_relative_fields(lines).persist()
    try:
        levels = level_counts(fields.select(label_level(field(F.col("fields"), 2)).alias("level")))
        write_lines(levels.select(format_level_count("level", "n_species").alias(LINE)), levels_out,
                    mode=mode, single_file=True)
        unresolved = fields.filter(field(F.col("fields"), 2) == "")
        write_lines(unresolved.select(format_no_relative(F.col("fields")).alias(LINE)), no_relatives_out,
                    mode=mode, single_file=single_file)
    finally:
        fields.unpersist()


def pipeline_job(
    spark: SparkSession,
    occurrences_path: str | list[str],
    relatives_out: str,
    levels_out: str,
    no_relatives_out: str,
    pool: str = "congeneric",
    mode: str = "errorifexists",
    single_file: bool = True,
    counts_out: str | None = None,
    skew: str = "adaptive",
) -> None:
    """All three steps: occurrence records to the relatives listing and both reports.

    Ingest and counting run as one plan with no intermediate text file, and
    the counts (one row per lineage) are written as a Parquet table (at
    ``counts_out``, or under the session's checkpoint folder). The relatives
    are computed from that table and the reports from the written listing,
    so after the one pass over the archive a lost executor never sends Spark
    back to rescan it.
    """
    if mode == "errorifexists":
        refuse_existing(spark, relatives_out, levels_out, no_relatives_out)
    counts = species_counts(clean_sightings(read_occurrences(spark, occurrences_path)))
    counts = reject_separators(counts, LINEAGE_RANKS)
    counts = counts_table(spark, counts, counts_out, "pipeline_job")
    write_lines(relative_lines(closest_relatives(counts, pool=pool, skew=skew)), relatives_out, mode=mode)
    reports_job(spark, relatives_out, levels_out, no_relatives_out, mode=mode, single_file=single_file)


def curation_job(spark: SparkSession, occurrences_path: str | list[str], sightings_out: str, left_out: str) -> None:
    """Occurrence records to a Parquet table of those fit for counting, and one of the others with the reason.

    See :func:`~cladewise.operators.records.curate_records` for what is kept, recovered and left out.
    Both are written from one intermediate table. The job refuses to write into an existing folder.
    """
    refuse_existing(spark, sightings_out, left_out)
    judged = materialize(curate_records(read_occurrences(spark, occurrences_path)), os.path.join(fresh_work_dir(spark, "curation_job"), "records"))
    judged.filter("reason IS NULL").drop("reason").write.parquet(sightings_out)
    judged.filter("reason IS NOT NULL").drop("recovered").write.parquet(left_out)


def refresh_job(
    spark: SparkSession,
    occurrences_path: str | list[str],
    earlier_path: str | list[str],
    listing_out: str,
    changes_out: str,
    set_aside_out: str,
    malformed_out: str,
    fmt: str = "text",
) -> None:
    """Renew a relatives listing from a new export, and tell what changed.

    ``listing_out`` gets the new listing in the form of the earlier one. Answers whose names hold a tab
    or a line break would break its lines, so they go to the Parquet table ``set_aside_out`` instead.
    ``changes_out`` compares all answers, set aside or not, with the earlier listing. Earlier lines that
    cannot be read go to ``malformed_out`` as ``line<TAB>reason``. The job refuses to write into an
    existing folder.
    """
    refuse_existing(spark, listing_out, changes_out, set_aside_out, malformed_out)
    counts = counts_table(spark, species_counts(clean_sightings(read_occurrences(spark, occurrences_path))), None, "refresh_job")
    relatives = materialize(closest_relatives(counts), os.path.join(fresh_work_dir(spark, "refresh_job"), "relatives"))
    broken = F.concat_ws("", LINEAGE_RANKS[-1], "relative", "taxon").rlike("[\t\n\r]")
    write_lines(relative_lines(relatives.filter(~broken)), listing_out)
    relatives.filter(broken).write.parquet(set_aside_out)
    earlier = read_lines(spark, earlier_path, fmt)
    bad = malformed_relative_lines(earlier)
    write_lines(bad.select(F.concat_ws("\t", LINE, "reason").alias(LINE)), malformed_out)
    relative_changes(parse_relative_lines(earlier), relatives).write.parquet(changes_out)
