"""Hand-built fixtures: every rank, both pools, ties, homonyms, ingest, line formats."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cladewise import (
    clean_sightings,
    closest_relatives,
    level_counts,
    malformed_relative_lines,
    malformed_sighting_lines,
    no_relatives,
    null_rank_summary,
    parse_relative_lines,
    parse_sighting_lines,
    project_ranks,
    relative_lines,
    sample_sightings,
    species_counts,
)
from cladewise.operators.ingest import sample_first_files
from cladewise.operators.reports import listing_levels
from cladewise.schema import LINEAGE_RANKS
from cladewise.sources.occurrences import read_occurrences

U = None  # an unresolved answer


def lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def sightings_lines(table):
    """Repeat every lineage ``n`` times as a tab-separated sightings line."""
    out = []
    for path, species, n, *_ in table:
        out += ["\t".join([*path.split(), species])] * n
    return out


def answers(spark, table, pool):
    counts = species_counts(parse_sighting_lines(lines_df(spark, sightings_lines(table))))
    result = closest_relatives(counts, pool=pool).collect()
    return {
        (tuple(r[c] for c in LINEAGE_RANKS[:-1]), r["species"]): (
            (r["relative"], r["level"], r["taxon"], r["relative_sightings"]) if r["level"] else U
        )
        for r in result
    }, result


# Made-up taxonomies for the tests below.
# Every rank and the two pools: (path, species, n, congeneric answer, all answer).
FX1 = [
    ("A P1 C1 O1 F1 G1", "a1", 5, ("a2", "genus", "G1", 3), ("a2", "genus", "G1", 3)),
    ("A P1 C1 O1 F1 G1", "a2", 3, ("a1", "genus", "G1", 5), ("a1", "genus", "G1", 5)),
    ("A P1 C1 O1 F1 G1", "a3", 1, ("a1", "genus", "G1", 5), ("a1", "genus", "G1", 5)),
    ("A P1 C1 O1 F1 G2", "b", 9, ("a1", "family", "F1", 5), ("a1", "family", "F1", 5)),
    ("A P1 C1 O1 F2 G3", "c", 2, ("a1", "order", "O1", 5), ("b", "order", "O1", 9)),
    ("A P1 C1 O2 F3 G4", "d", 4, ("a1", "class", "C1", 5), ("b", "class", "C1", 9)),
    ("A P1 C2 O3 F4 G5", "e", 6, ("a1", "phylum", "P1", 5), ("b", "phylum", "P1", 9)),
    ("A P2 C3 O4 F5 G6", "f", 7, ("a1", "kingdom", "A", 5), ("b", "kingdom", "A", 9)),
    ("B P3 C4 O5 F6 G7", "g", 8, U, ("h", "family", "F6", 2)),
    ("B P3 C4 O5 F6 G8", "h", 2, U, ("g", "family", "F6", 8)),
    ("C P4 C5 O6 F7 G9", "i", 1, U, U),
]

# Ties go to the smallest name.
FX2 = [
    ("A P C O F G1", "t1", 4, ("t2", "genus", "G1", 4), ("t2", "genus", "G1", 4)),
    ("A P C O F G1", "t2", 4, ("t1", "genus", "G1", 4), ("t1", "genus", "G1", 4)),
    ("A P C O F G1", "t3", 4, ("t1", "genus", "G1", 4), ("t1", "genus", "G1", 4)),
    ("A P C O F G2", "u", 1, ("t1", "family", "F", 4), ("t1", "family", "F", 4)),
]

# Homonyms and reused taxon names. Row 5 catches a top two taken over rows
# instead of names; row 6 catches grouping by genus name instead of path.
FX3 = [
    ("A P C O F G1", "x", 9, ("y", "genus", "G1", 2), ("y", "genus", "G1", 2)),
    ("A P C O F G1", "y", 2, ("x", "genus", "G1", 9), ("x", "genus", "G1", 9)),
    ("A P C O F G2", "x", 8, ("z", "genus", "G2", 3), ("z", "genus", "G2", 3)),
    ("A P C O F G2", "z", 3, ("x", "genus", "G2", 8), ("x", "genus", "G2", 8)),
    ("A P C O F G3", "x", 1, ("z", "family", "F", 3), ("z", "family", "F", 3)),
    ("B P C O F G1", "w", 7, U, U),
]


@pytest.mark.parametrize("table", [FX1, FX2, FX3], ids=["every_rank", "ties", "homonyms"])
@pytest.mark.parametrize("pool,column", [("congeneric", 3), ("all", 4)])
def test_closest_relative_fixtures(spark, table, pool, column):
    got, rows = answers(spark, table, pool)
    want = {(tuple(t[0].split()), t[1]): t[column] for t in table}
    assert got == want
    assert len(rows) == len(table)


def test_unresolved_rows_have_nulls_and_zero(spark):
    _, rows = answers(spark, FX1, "congeneric")
    for r in rows:
        if r["relative"] is None:
            assert r["level"] is None and r["taxon"] is None and r["relative_sightings"] == 0


@pytest.mark.parametrize(
    "pool,want",
    [
        ("congeneric", {"genus": 3, "family": 1, "order": 1, "class": 1, "phylum": 1, "kingdom": 1, "None": 3}),
        ("all", {"genus": 3, "family": 3, "order": 1, "class": 1, "phylum": 1, "kingdom": 1, "None": 1}),
    ],
)
def test_level_counts_of_fixture_one(spark, pool, want):
    counts = species_counts(parse_sighting_lines(lines_df(spark, sightings_lines(FX1))))
    got = {r["level"]: r["n_species"] for r in level_counts(closest_relatives(counts, pool=pool)).collect()}
    assert got == want


def test_relatives_listing_lines(spark):
    counts = species_counts(parse_sighting_lines(lines_df(spark, sightings_lines(FX1))))
    lines = {r["line"] for r in relative_lines(closest_relatives(counts)).collect()}
    assert "a1\ta2\tgenus - G1\t3" in lines
    assert "f\ta1\tkingdom - A\t5" in lines
    assert "i\t\t\t0" in lines


def test_up_to_limits_the_climb(spark):
    counts = species_counts(parse_sighting_lines(lines_df(spark, sightings_lines(FX1))))
    rows = {r["species"]: r for r in closest_relatives(counts, up_to="family").collect()}
    assert rows["b"]["level"] == "family"
    assert rows["c"]["relative"] is None and rows["c"]["relative_sightings"] == 0
    genus_only = {r["species"]: r["level"] for r in closest_relatives(counts, up_to="genus").collect()}
    assert genus_only == {"a1": "genus", "a2": "genus", "a3": "genus", "b": None, "c": None, "d": None,
                          "e": None, "f": None, "g": None, "h": None, "i": None}


# --------------------------------------------------------------------------
# Ingest


def _occurrence_file(folder, rows):
    names = [*LINEAGE_RANKS, "record_id", "note"]
    columns = {n: [r[i] for r in rows] for i, n in enumerate(names)}
    table = pa.table(
        {n: pa.array(v, type=pa.int64() if n == "record_id" else pa.string()) for n, v in columns.items()}
    )
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "part-0.parquet")
    pq.write_table(table, path, row_group_size=300)
    return path


def test_ingest_keeps_complete_rows_only(spark, scratch_dir):
    # Made-up occurrence records: complete, incomplete and repeated ones.
    full = ["K", "P", "C", "O", "F", "G", "S"]
    rows = [[*full, 1, "x"], [*full, 2, "x"]]  # two identical lineages
    for i in range(7):  # each row null in a different rank
        r = list(full)
        r[i] = None
        rows.append([*r, 10 + i, "x"])
    rows.append([*full, 20, None])  # complete, null note
    rows.append(["K", "P", "C", "O", "F", "", "S"] + [21, "x"])  # empty genus
    path = _occurrence_file(scratch_dir, rows)
    occurrences = read_occurrences(spark, path)
    got = [tuple(r) for r in clean_sightings(occurrences).collect()]
    assert sorted(got) == sorted([tuple(full)] * 3 + [("K", "P", "C", "O", "F", "", "S")])
    assert project_ranks(occurrences).count() == len(rows)
    summary = {r["rank"]: (r["null_rows"], r["first_null_rows"]) for r in null_rank_summary(occurrences).collect()}
    assert summary == {rank: (1, 1) for rank in LINEAGE_RANKS}


def test_sample_is_first_complete_rows_in_file_order(spark, scratch_dir):
    rows = []
    for i in range(3000):
        complete = i % 2 == 0
        rows.append(["K", "P", "C", "O", "F", "G" if complete else None, f"s{i:05d}", i, None])
    path = _occurrence_file(scratch_dir, rows)
    want = sorted(f"s{i:05d}" for i in range(0, 2000, 2))
    sample = sample_sightings(read_occurrences(spark, path), 1000)
    assert sorted(r["species"] for r in sample.collect()) == want
    assert sorted(r["species"] for r in sample_first_files(spark, path, 1000).collect()) == want


def test_sample_reads_files_in_path_order(spark, scratch_dir):
    first = [["K", "P", "C", "O", "F", "G", f"a{i}", i, None] for i in range(5)]
    second = [["K", "P", "C", "O", "F", "G", f"b{i}", i, None] for i in range(5)]
    for name, rows in (("b", second), ("a", first)):
        table = pa.table({
            n: pa.array([r[j] for r in rows], type=pa.int64() if n == "record_id" else pa.string())
            for j, n in enumerate([*LINEAGE_RANKS, "record_id", "note"])
        })
        pq.write_table(table, os.path.join(scratch_dir, f"{name}.parquet"))
    got = sorted(r["species"] for r in sample_first_files(spark, scratch_dir, 7).collect())
    assert got == sorted([f"a{i}" for i in range(5)] + ["b0", "b1"])


# --------------------------------------------------------------------------
# Sightings lines


# Made-up sightings lines, several deliberately malformed, with the reason expected for each.
SIGHTING_LINES = [
    ("A\tP\tC\tO\tF\tG\tPuma concolor", None),
    ("A\tP\tC\tO\tF\t\ts", None),
    ('A\tP\tC\tO\tF\tG\t"s"', None),
    ("A\tP\tC\tO\tF\tG\ts ", None),
    ("A\tP\tC\tO\tF\tG", "too_few_fields"),
    ("A\tP\tC\tO\tF\tG\t", "empty_species"),
    ("A\tP\tC\tO\tF\tG\ts\textra", "too_many_fields"),
    ("", "blank"),
    ("   ", "too_few_fields"),
]


def test_sightings_lines_parse_and_quarantine(spark):
    df = lines_df(spark, [line for line, _ in SIGHTING_LINES])
    parsed = [tuple(r) for r in parse_sighting_lines(df).collect()]
    assert sorted(parsed) == sorted([
        ("A", "P", "C", "O", "F", "G", "Puma concolor"),
        ("A", "P", "C", "O", "F", "", "s"),
        ("A", "P", "C", "O", "F", "G", '"s"'),
        ("A", "P", "C", "O", "F", "G", "s "),
    ])
    bad = {(r["line"], r["reason"]) for r in malformed_sighting_lines(df).collect()}
    assert bad == {(line, reason) for line, reason in SIGHTING_LINES if reason}


def test_malformed_lines_can_fail_the_job(spark):
    df = lines_df(spark, ["A\tP\tC\tO\tF\tG"])
    with pytest.raises(Exception, match="too_few_fields"):
        parse_sighting_lines(df, on_malformed="fail").collect()


def test_empty_input_gives_empty_results_with_schemas(spark):
    df = lines_df(spark, [])
    relatives = closest_relatives(species_counts(parse_sighting_lines(df)))
    assert relatives.count() == 0
    assert relatives.columns == [*LINEAGE_RANKS, "relative", "level", "taxon", "relative_sightings"]
    assert level_counts(relatives).count() == 0


# --------------------------------------------------------------------------
# Relatives listing


# A made-up relatives listing, and deliberately malformed lines with their expected reasons.
LISTING = [
    "a1\ta2\tgenus - G1\t3",
    "p\tq\tgenus - \t1",
    "b\ta1\tfamily - Incertae sedis\t5",
    "i\t\t\t0",
    "m\tn\torder - A - B\t7",
]
BAD_LISTING = [
    ("", "blank"),
    ("a\tb\tgenus - G", "field_count"),
    ("a\tb\tgenus - G\t1\textra", "field_count"),
    ("a\tb\tgenus-G\t1", "bad_label"),
    ("a\tb\tgenus - G\tmany", "bad_count"),
    ("a\tb\tgenus - G\t1234567890123456789", "bad_count"),
    ("a\tb\tgenus - G\t-1", "bad_count"),
    ("a\tb\tgenus - G\t12\r", "bad_count"),
    ("a\tb\tgenus - G\t١٢", "bad_count"),  # Arabic-Indic digits are not ASCII digits
]


def test_listing_parse(spark):
    df = lines_df(spark, LISTING + [line for line, _ in BAD_LISTING])
    got = {tuple(r) for r in parse_relative_lines(df).collect()}
    assert got == {
        ("a1", "a2", "genus", "G1", 3),
        ("p", "q", "genus", "", 1),
        ("b", "a1", "family", "Incertae sedis", 5),
        ("i", None, None, None, 0),
        ("m", "n", "order", "A - B", 7),
    }
    bad = {(r["line"], r["reason"]) for r in malformed_relative_lines(df).collect()}
    assert bad == set(BAD_LISTING)


def test_listing_reports(spark):
    df = lines_df(spark, LISTING + [line for line, _ in BAD_LISTING] + ["i\t\t\t0"])
    got = {r["level"]: r["n_species"] for r in level_counts(listing_levels(df)).collect()}
    assert got == {"genus": 2, "family": 1, "order": 1, "None": 2}
    assert [tuple(r) for r in no_relatives(df).collect()] == [("i", "List(i, , , 0)")] * 2
