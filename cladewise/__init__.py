"""Lineage analytics on Spark.

Clean raw biodiversity occurrence records, count sightings per lineage, find
each lineage's closest relative with the most sightings by climbing a
taxonomy from genus to kingdom, and report which ranks supplied the answers.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the whole
job and the executors run it without Python workers.
"""

from cladewise.schema import LINEAGE_RANKS, PARENT_RANKS, SPECIES
from cladewise.operators.ingest import (
    clean_sightings,
    null_rank_summary,
    project_ranks,
    sample_sightings,
)
from cladewise.operators.parse import (
    malformed_relative_lines,
    malformed_sighting_lines,
    parse_relative_lines,
    parse_sighting_lines,
)
from cladewise.operators.counts import (
    dataset_contributions,
    distinct_record_counts,
    genus_peer_summary,
    homonyms,
    monotypic_genera,
    species_counts,
    taxon_name_reuse,
    taxon_totals,
    top_lineages,
)
from cladewise.operators.relatives import (
    closest_relatives,
    relatives_by_step,
    top_candidates,
)
from cladewise.operators.reports import (
    level_count_lines,
    level_counts,
    lineage_level_counts,
    no_relatives,
    pool_differences,
    relative_lines,
    relative_popularity,
    unresolved_lineages,
)
from cladewise.operators.sketches import approx_distinct_lineages, heavy_lineages
from cladewise.operators.skew import salted_join, skew_join

__all__ = [
    "LINEAGE_RANKS",
    "PARENT_RANKS",
    "SPECIES",
    "approx_distinct_lineages",
    "clean_sightings",
    "closest_relatives",
    "dataset_contributions",
    "distinct_record_counts",
    "genus_peer_summary",
    "heavy_lineages",
    "homonyms",
    "level_count_lines",
    "level_counts",
    "lineage_level_counts",
    "malformed_relative_lines",
    "malformed_sighting_lines",
    "monotypic_genera",
    "no_relatives",
    "null_rank_summary",
    "parse_relative_lines",
    "parse_sighting_lines",
    "pool_differences",
    "project_ranks",
    "relative_lines",
    "relative_popularity",
    "relatives_by_step",
    "salted_join",
    "sample_sightings",
    "skew_join",
    "species_counts",
    "taxon_name_reuse",
    "taxon_totals",
    "top_candidates",
    "top_lineages",
    "unresolved_lineages",
]
