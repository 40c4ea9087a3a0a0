"""Column expressions for the tab-separated text formats.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python worker involved.

Sightings lines hold the seven lineage names joined by single tabs. Relatives
lines hold ``species<TAB>relative<TAB><level> - <taxon><TAB>count``, with
``species<TAB><TAB><TAB>0`` for a species that found no relative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
# Separator between the rank and the taxon name in a relatives label.
LABEL_SEPARATOR = " - "
# A count field is one to eighteen ASCII digits, so it always fits a bigint.
# \A and \z anchor at the very ends: Java's $ would also accept a trailing "\r".
COUNT_PATTERN = r"\A[0-9]{1,18}\z"

# Reasons a sightings line is set aside, in the order they are tested.
SIGHTING_REASONS = ("blank", "too_few_fields", "too_many_fields", "empty_species")
# Reasons a relatives line is set aside, in the order they are tested.
RELATIVE_REASONS = ("blank", "field_count", "bad_label", "bad_count")


def split_fields(line: Column | str) -> Column:
    """Split a line on every tab, keeping empty fields, trailing ones included."""
    return F.split(_col(line), TAB, -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or null past the end."""
    return F.get(fields, index)


def sighting_line_reason(line: Column | str, n_ranks: int = 7) -> Column:
    """Why a sightings line cannot be read, or null for a valid line.

    A valid line splits into exactly ``n_ranks`` fields whose last one is
    non-empty. Spaces alone do not make a line blank.
    """
    line = _col(line)
    n = F.size(split_fields(line))
    return (
        F.when(line == "", F.lit("blank"))
        .when(n < n_ranks, F.lit("too_few_fields"))
        .when(n > n_ranks, F.lit("too_many_fields"))
        .when(field(split_fields(line), n_ranks - 1) == "", F.lit("empty_species"))
    )


def relative_line_reason(line: Column | str) -> Column:
    """Why a relatives line cannot be read, or null for a well-formed line."""
    line = _col(line)
    fields = split_fields(line)
    label = field(fields, 2)
    return (
        F.when(line == "", F.lit("blank"))
        .when(F.size(fields) != 4, F.lit("field_count"))
        .when((label != "") & ~label.contains(LABEL_SEPARATOR), F.lit("bad_label"))
        .when(~field(fields, 3).rlike(COUNT_PATTERN), F.lit("bad_count"))
    )


def label_level(label: Column | str) -> Column:
    """Rank part of a ``<rank> - <taxon>`` label: the text before the first separator."""
    label = _col(label)
    return F.when(label != "", F.get(F.split(label, LABEL_SEPARATOR, 2), 0))


def label_taxon(label: Column | str) -> Column:
    """Taxon part of a label: all text after the first separator, kept whole."""
    label = _col(label)
    return F.when(label != "", F.get(F.split(label, LABEL_SEPARATOR, 2), 1))


def format_label(level: Column | str, taxon: Column | str) -> Column:
    """``<rank> - <taxon>``, or the empty string when there is no rank."""
    return F.coalesce(F.concat(_col(level), F.lit(LABEL_SEPARATOR), _col(taxon)), F.lit(""))


def format_sighting_line(ranks: Sequence[str]) -> Column:
    """The lineage names joined by tabs, verbatim, with no quoting."""
    return F.concat_ws(TAB, *[F.col(r) for r in ranks])


def format_relative_line(
    species: Column | str = "species",
    relative: Column | str = "relative",
    level: Column | str = "level",
    taxon: Column | str = "taxon",
    relative_sightings: Column | str = "relative_sightings",
) -> Column:
    """``species<TAB>relative<TAB><level> - <taxon><TAB>count``.

    An unresolved row (null relative, level and taxon, count 0) gives
    ``species<TAB><TAB><TAB>0``. ``concat_ws`` skips nulls, so every field is
    coalesced to the empty string first to keep the field positions.
    """
    return F.concat_ws(
        TAB,
        _col(species),
        F.coalesce(_col(relative), F.lit("")),
        format_label(level, taxon),
        _col(relative_sightings).cast("string"),
    )


def format_level_count(level: Column | str, n: Column | str) -> Column:
    """A level count as the report prints it: ``(genus,3)``."""
    return F.format_string("(%s,%d)", _col(level), _col(n))


def format_no_relative(fields: Column) -> Column:
    """An unresolved relatives line as the report prints it: ``List(name, , , 0)``.

    This is the list rendering of the line's four fields joined by ``", "``.
    """
    return F.concat(F.lit("List("), F.array_join(fields, ", "), F.lit(")"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
