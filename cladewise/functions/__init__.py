"""Scalar column expressions: line formats, label parsing and lineage prefixes."""

from cladewise.functions.lineage import all_present, level_name, prefix, prefix_keys, taxon_at
from cladewise.functions.lines import (
    LABEL_SEPARATOR,
    TAB,
    field,
    format_label,
    format_level_count,
    format_no_relative,
    format_relative_line,
    format_sighting_line,
    label_level,
    label_taxon,
    relative_line_reason,
    sighting_line_reason,
    split_fields,
)

__all__ = [
    "LABEL_SEPARATOR",
    "TAB",
    "all_present",
    "field",
    "format_label",
    "format_level_count",
    "format_no_relative",
    "format_relative_line",
    "format_sighting_line",
    "label_level",
    "label_taxon",
    "level_name",
    "prefix",
    "prefix_keys",
    "relative_line_reason",
    "sighting_line_reason",
    "split_fields",
    "taxon_at",
]
