"""Reading the text formats into typed rows, and quarantining what cannot be read.

Every line is split once on every tab, keeping empty fields. Valid lines turn
into rows; invalid ones never fail the job but can be set aside with the
reason, so the two outputs always add up to the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cladewise.functions.lines import (
    COUNT_PATTERN,
    LABEL_SEPARATOR,
    field,
    relative_line_reason,
    TAB,
    sighting_line_reason,
    split_fields,
)
from cladewise.schema import LINEAGE_RANKS
from cladewise.sources.text import LINE

_FIELDS = "_fields"
#: Rows that a counted line is repeated to at once.
REPEAT_BLOCK = 10_000


def parse_sighting_lines(
    lines: DataFrame,
    ranks: Sequence[str] = LINEAGE_RANKS,
    on_malformed: str = "drop",
    empty_species: bool = False,
) -> DataFrame:
    """One row per valid sightings line, with the rank names verbatim.

    A valid line splits into exactly ``len(ranks)`` fields and the last one is
    non-empty. An empty field is an empty string, never null. With
    ``on_malformed="drop"`` invalid lines give no row (see
    :func:`malformed_sighting_lines` for them); ``"fail"`` stops the job at the
    first one with its reason. ``empty_species=True`` also accepts an empty last
    field, to read back text that ingest wrote from records with such names.
    """
    n = len(ranks)
    split = lines.select(F.col(LINE), split_fields(LINE).alias(_FIELDS))
    valid = F.size(_FIELDS) == n
    if not empty_species:
        valid = valid & (field(F.col(_FIELDS), n - 1) != "")
    if on_malformed == "fail":
        split = split.filter(
            F.when(
                ~valid,
                F.raise_error(
                    F.concat(
                        F.lit("malformed sightings line ("),
                        sighting_line_reason(LINE, n),
                        F.lit("): "),
                        F.col(LINE),
                    )
                ),
            ).otherwise(F.lit(True))
        )
    elif on_malformed == "drop":
        split = split.filter(valid)
    else:
        raise ValueError(f"on_malformed must be 'drop' or 'fail', got {on_malformed!r}")
    return split.select(*[field(F.col(_FIELDS), i).alias(r) for i, r in enumerate(ranks)])


def count_sighting_lines(lines: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """Sightings per lineage of the valid lines, counted before they are split.

    Equal lines are equal lineages, so whole lines are grouped first and only the distinct ones are
    split. The result equals counting the rows of :func:`parse_sighting_lines`. No rank is null.
    """
    return split_counted_lines(count_lines(lines), ranks)


def count_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line, valid or not, with the number of times it occurs as ``sightings``."""
    return lines.groupBy(LINE).agg(F.count(F.lit(1)).alias("sightings"))


def split_counted_lines(counted: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """The valid lines of :func:`count_lines` as sightings per lineage."""
    tabs = F.length(LINE) - F.length(F.replace(F.col(LINE), F.lit(TAB), F.lit("")))
    fields = split_fields(LINE)
    return counted.filter((tabs == len(ranks) - 1) & ~F.endswith(F.col(LINE), F.lit(TAB))).select(
        *[F.coalesce(field(fields, i), F.lit("")).alias(r) for i, r in enumerate(ranks)], "sightings"
    )


def malformed_counted_lines(counted: DataFrame, n_ranks: int = len(LINEAGE_RANKS)) -> DataFrame:
    """:func:`malformed_sighting_lines` from :func:`count_lines`, a row for every time a line occurs.

    A line is repeated in blocks that are spread over the tasks, so one that occurs very often
    (a blank one, say) is not written by a single task.
    """
    bad = counted.select(LINE, sighting_line_reason(LINE, n_ranks).alias("reason"), "sightings").filter("reason is not null")
    blocks = bad.select("*", F.explode(F.sequence(F.lit(0), F.col("sightings") - 1, F.lit(REPEAT_BLOCK))).alias("done"))
    size = F.least(F.lit(REPEAT_BLOCK), F.col("sightings") - F.col("done")).cast("int")
    return blocks.repartition(LINE, "done").select(F.explode(F.array_repeat(LINE, size)).alias(LINE), "reason")


def malformed_sighting_lines(lines: DataFrame, n_ranks: int = len(LINEAGE_RANKS)) -> DataFrame:
    """The sightings lines that cannot be read, each with the first reason that applies.

    Reasons, in order: ``blank``, ``too_few_fields``, ``too_many_fields``,
    ``empty_species``.
    """
    return (
        lines.select(F.col(LINE), sighting_line_reason(LINE, n_ranks).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def parse_relative_lines(lines: DataFrame) -> DataFrame:
    """One typed row per well-formed relatives line.

    Well formed: exactly four fields, the fourth one to eighteen ASCII digits,
    the third empty or containing ``" - "``. ``relative`` is null when empty;
    ``level`` is the text before the first ``" - "`` and ``taxon`` all text
    after it (possibly empty, or itself holding ``" - "``); both are null for
    an empty label. Text is kept verbatim.
    """
    f = F.col("fields")
    label = field(f, 2)
    parts = F.split(label, LABEL_SEPARATOR, 2)
    return well_formed_relative_fields(lines).select(
        field(f, 0).alias("species"),
        F.when(field(f, 1) != "", field(f, 1)).alias("relative"),
        F.when(label != "", F.get(parts, 0)).alias("level"),
        F.when(label != "", F.get(parts, 1)).alias("taxon"),
        field(f, 3).cast("bigint").alias("relative_sightings"),
    )


def well_formed_relative_fields(lines: DataFrame) -> DataFrame:
    """The well-formed relatives lines as their four raw fields (``fields`` array)."""
    split = lines.select(split_fields(LINE).alias("fields"))
    f = F.col("fields")
    label = field(f, 2)
    return split.filter(
        (F.size(f) == 4)
        & ((label == "") | label.contains(LABEL_SEPARATOR))
        & field(f, 3).rlike(COUNT_PATTERN)
    )


def malformed_relative_lines(lines: DataFrame) -> DataFrame:
    """The relatives lines the report job cannot read, each with the first reason that applies.

    Reasons, in order: ``blank``, ``field_count``, ``bad_label``, ``bad_count``.
    """
    return (
        lines.select(F.col(LINE), relative_line_reason(LINE).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
