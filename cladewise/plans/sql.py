"""Building blocks of the DuckDB SQL kept beside each query.

That SQL states what a query returns in plain DuckDB SQL over the
tables ``occurrences``, ``sighting_lines`` and ``relative_lines``. It shares
no logic with the Spark plans: the closest relative, in particular, is
written straight from its definition as a same-kingdom pairwise join ranked
with ``row_number()``, which is quadratic and only meant for small test
data. The tests compare every query with its SQL.
"""

from __future__ import annotations

# The seven lineage columns, quoted for SQL (``order`` is a keyword).
RANKS_SQL = 'kingdom, phylum, "class", "order", family, genus, species'
GENUS_PATH_SQL = 'kingdom, phylum, "class", "order", family, genus'
_PARENTS = ["kingdom", "phylum", '"class"', '"order"', "family", "genus"]
_LEVELS = ["kingdom", "phylum", "class", "order", "family", "genus"]


def _qualified(alias: str, cols: list[str]) -> str:
    return ", ".join(f"{alias}.{c}" for c in cols)


# Valid sightings lines split into the seven ranks.
SIGHTINGS_FROM_LINES_SQL = """
SELECT f[1] AS kingdom, f[2] AS phylum, f[3] AS "class", f[4] AS "order",
       f[5] AS family, f[6] AS genus, f[7] AS species
FROM (SELECT string_split(line, chr(9)) AS f FROM sighting_lines)
WHERE len(f) = 7 AND f[7] <> ''
"""

# Occurrence records with all seven ranks present, reduced to the ranks.
SIGHTINGS_FROM_OCCURRENCES_SQL = f"""
SELECT {RANKS_SQL} FROM occurrences
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in [*_PARENTS, "species"])}
"""


def counts_sql(sightings_sql: str) -> str:
    """Sightings per distinct lineage."""
    return f"""
SELECT {RANKS_SQL}, count(*) AS sightings
FROM ({sightings_sql}) AS s
GROUP BY {RANKS_SQL}
"""


def _depth_case(s: str, p: str) -> str:
    """Number of leading ranks (at most six) on which lineages ``s`` and ``p`` agree."""
    whens = " ".join(
        f"WHEN {s}.{c} <> {p}.{c} THEN {i}" for i, c in enumerate(_PARENTS[1:], start=1)
    )
    return f"CASE {whens} ELSE 6 END"


def _by_depth(depth: str, values: list[str]) -> str:
    whens = " ".join(f"WHEN {i} THEN {v}" for i, v in enumerate(values, start=1))
    return f"CASE {depth} {whens} END"


def relatives_sql(sightings_sql: str, pool: str = "congeneric", min_depth: int = 1) -> str:
    """Closest relative of every lineage, with its own count as ``sightings``.

    Candidates are pool lineages of the same kingdom with another species
    name and at least ``min_depth`` leading ranks in common; the best has the
    greatest depth, then the most sightings, then the smallest name.
    """
    pool_filter = "WHERE n_in_genus >= 2" if pool == "congeneric" else ""
    levels = [f"'{lv}'" for lv in _LEVELS]
    own = [f"c.{c}" for c in _PARENTS]
    return f"""
WITH counts AS ({counts_sql(sightings_sql)}),
sized AS (
  SELECT *, count(*) OVER (PARTITION BY {GENUS_PATH_SQL}) AS n_in_genus FROM counts
),
pool AS (SELECT * FROM sized {pool_filter}),
pairs AS (
  SELECT {_qualified("s", [*_PARENTS, "species"])},
         p.species AS relative, p.sightings AS relative_sightings,
         {_depth_case("s", "p")} AS depth
  FROM counts s JOIN pool p ON s.kingdom = p.kingdom AND s.species <> p.species
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY {RANKS_SQL} ORDER BY depth DESC, relative_sightings DESC, relative ASC
  ) AS rn
  FROM pairs WHERE depth >= {min_depth}
)
SELECT {_qualified("c", [*_PARENTS, "species"])},
       b.relative,
       {_by_depth("b.depth", levels)} AS level,
       {_by_depth("b.depth", own)} AS taxon,
       coalesce(b.relative_sightings, 0) AS relative_sightings,
       c.sightings
FROM counts c LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) b
  ON {" AND ".join(f"c.{x} = b.{x}" for x in [*_PARENTS, "species"])}
"""


def relatives_columns_sql(relatives: str) -> str:
    """The eleven relatives columns of :func:`relatives_sql`, without the own count."""
    return f"SELECT {RANKS_SQL}, relative, level, taxon, relative_sightings FROM ({relatives}) AS r"


def relatives_by_step_sql(sightings_sql: str, pool: str = "congeneric") -> str:
    """The answer of every lineage after each rank step, genus first."""
    pool_filter = "WHERE n_in_genus >= 2" if pool == "congeneric" else ""
    levels = [f"'{lv}'" for lv in _LEVELS]
    own = [f"c.{c}" for c in _PARENTS]
    steps = ", ".join(f"({d}, '{lv}')" for d, lv in enumerate(_LEVELS, start=1))
    return f"""
WITH counts AS ({counts_sql(sightings_sql)}),
sized AS (
  SELECT *, count(*) OVER (PARTITION BY {GENUS_PATH_SQL}) AS n_in_genus FROM counts
),
pool AS (SELECT * FROM sized {pool_filter}),
pairs AS (
  SELECT {_qualified("s", [*_PARENTS, "species"])},
         p.species AS relative, p.sightings AS relative_sightings,
         {_depth_case("s", "p")} AS depth
  FROM counts s JOIN pool p ON s.kingdom = p.kingdom AND s.species <> p.species
),
steps(min_depth, step) AS (VALUES {steps}),
ranked AS (
  SELECT pairs.*, steps.step, row_number() OVER (
    PARTITION BY steps.step, {_qualified("pairs", [*_PARENTS, "species"])}
    ORDER BY depth DESC, relative_sightings DESC, relative ASC
  ) AS rn
  FROM pairs JOIN steps ON pairs.depth >= steps.min_depth
)
SELECT st.step, {_qualified("c", [*_PARENTS, "species"])},
       b.relative,
       {_by_depth("b.depth", levels)} AS level,
       {_by_depth("b.depth", own)} AS taxon,
       coalesce(b.relative_sightings, 0) AS relative_sightings
FROM counts c CROSS JOIN steps st
LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) b
  ON b.step = st.step AND {" AND ".join(f"c.{x} = b.{x}" for x in [*_PARENTS, "species"])}
"""


def level_counts_sql(relatives: str) -> str:
    """Lineages per resolving rank, ``None`` for the unresolved."""
    return f"""
SELECT coalesce(level, 'None') AS level, count(*) AS n_species
FROM ({relatives}) AS r GROUP BY coalesce(level, 'None')
"""


# Well-formed relatives listing lines as their four fields.
LISTING_FIELDS_SQL = """
SELECT f FROM (SELECT string_split(line, chr(9)) AS f FROM relative_lines)
WHERE len(f) = 4 AND (f[3] = '' OR contains(f[3], ' - '))
  AND regexp_full_match(f[4], '[0-9]{1,18}')
"""

# The level of every well-formed listing line (null when unresolved).
LISTING_LEVELS_SQL = f"""
SELECT CASE WHEN f[3] = '' THEN NULL ELSE split_part(f[3], ' - ', 1) END AS level
FROM ({LISTING_FIELDS_SQL}) AS w
"""
