"""Curation, name variants and country profiles on small hand-made records."""

from __future__ import annotations

import itertools
import math

from cladewise.operators.counts import species_counts
from cladewise.operators.ingest import clean_sightings
from cladewise.operators.records import country_diversity, curate_records, species_cube
from cladewise.operators.reports import relative_changes
from cladewise.operators.variants import fold_name, name_variants
from cladewise.plans.tables import load_occurrences
from cladewise.schema import LINEAGE_RANKS
from tests.conftest import data_dir

NAMES = ", ".join(f"`{r}` string" for r in LINEAGE_RANKS)
CAT, DOG = ("A", "C", "M", "Car", "Fel", "Felis", "F. catus"), ("A", "C", "M", "Car", "Can", "Canis", "C. lupus")


def without(lineage, *ranks):
    return tuple(None if r in ranks else name for r, name in zip(LINEAGE_RANKS, lineage, strict=True))


def test_records_are_recovered_only_when_one_lineage_fits(spark):
    twin = (*DOG[:5], "Other", "C. lupus")
    rows = [
        (1, *CAT, "PRESENT"),
        (1, *CAT, "PRESENT"),
        (2, *without(CAT, "genus", "kingdom"), "PRESENT"),
        (3, *DOG, "PRESENT"),
        (4, *twin, None),
        (5, *without(DOG, "genus"), "PRESENT"),
        (6, *without(DOG, "family"), "PRESENT"),
        (7, *without(CAT, "species"), "PRESENT"),
        (8, *CAT, "ABSENT"),
        (9, *without(("B", *CAT[1:]), "genus"), "PRESENT"),
        (10, "B", *CAT[1:], "ABSENT"),
    ]
    found = curate_records(spark.createDataFrame(rows, f"gbifid long, {NAMES}, occurrencestatus string")).collect()
    by_id = {r["gbifid"]: (tuple(r[1:8]), r["recovered"], r["reason"]) for r in found}
    assert len(found) == 10
    assert by_id[1] == (CAT, False, None)
    assert by_id[2] == (CAT, True, None)
    assert by_id[4] == (twin, False, None)
    assert by_id[6] == (DOG, True, None)
    assert {i: by_id[i][2] for i in (5, 7, 8, 9, 10)} == {
        5: "several matches", 7: "no species", 8: "absent", 9: "no match", 10: "absent",
    }


def test_folding_ignores_case_accents_quotes_and_spaces():
    assert fold_name(' "Felis  cátus" ') == fold_name("FELIS cátus") == "felis catus"
    assert fold_name("Felis × catus") != fold_name("Felis catus")


def test_name_variants_against_pairwise_comparison(spark):
    counts = species_counts(clean_sightings(load_occurrences(spark, data_dir("sf0.01"))))
    rows = {tuple(r[:7]): r["sightings"] for r in counts.collect()}
    folded = {row: tuple(map(fold_name, row)) for row in rows}
    groups = {}
    for row in rows:
        groups.setdefault(folded[row], []).append(row)
    expected = {row: min(g, key=lambda r: (-rows[r], r)) for g in groups.values() if len(g) > 1 for row in g}
    found = name_variants(counts).collect()
    assert expected and len(found) == len(expected)
    assert {tuple(r[:7]): tuple(r[8:]) for r in found} == expected
    assert all(r["sightings"] == rows[tuple(r[:7])] for r in found)


def test_country_profile_against_all_pairs(spark):
    seen = [CAT] * 3 + [DOG] + [(*DOG[:6], "C. aureus")] * 2 + [("P", *CAT[1:])]
    rows = [(i, "AQ", *s, "PRESENT") for i, s in enumerate(seen)] + [(99, "BV", *CAT, "PRESENT"), (100, None, *CAT, "PRESENT")]
    got = country_diversity(spark.createDataFrame(rows, f"gbifid long, countrycode string, {NAMES}, occurrencestatus string"))
    found = {r[0]: r[1:] for r in got.collect()}
    distances = [7 - next((i for i in range(7) if a[i] != b[i])) for a, b in itertools.combinations(set(seen), 2)]
    shannon = -sum(p * math.log(p) for p in (3 / 7, 1 / 7, 2 / 7, 1 / 7))
    expected = (7, 4, shannon, 4 + 2 * 1 / (2 * 2), sum(distances) / len(distances))
    assert all(math.isclose(a, b) for a, b in zip(found["AQ"], expected, strict=True))
    assert found["BV"] == (1, 1, 0.0, 1.0, None) and len(found) == 2


def test_cube_cells_and_family_effort(spark):
    other = (*CAT[:5], "Lynx", "L. lynx")
    rows = [
        (1, *CAT, 2001, -0.5, 179.5, "PRESENT"),
        (1, *CAT, 2001, -0.5, 179.5, "PRESENT"),
        (2, *other, 2001, -1.0, 179.0, "PRESENT"),
        (3, *CAT, 2001, float("nan"), 0.0, "PRESENT"),
        (4, *CAT, None, 1.0, 0.0, "PRESENT"),
        (5, *CAT, 2001, -0.5, 179.5, "ABSENT"),
    ]
    schema = f"gbifid long, {NAMES}, year int, decimallatitude double, decimallongitude double, occurrencestatus string"
    found = {tuple(r[6:]) for r in species_cube(spark.createDataFrame(rows, schema)).collect()}
    assert found == {("F. catus", 2001, -1, 179, 1, 2), ("L. lynx", 2001, -1, 179, 1, 2)}


def test_changes_between_listings(spark):
    schema = "species string, relative string, level string, taxon string, relative_sightings long"
    before = [("a", "b", "genus", "G", 3), ("a", "b", "genus", "G", 5), ("b", None, None, None, 0), ("old", "a", "genus", "G", 1)]
    now = [("a", "b", "genus", "G", 9), ("b", "a", "genus", "G", 2), ("new", None, None, None, 0)]
    got = relative_changes(spark.createDataFrame(before, schema), spark.createDataFrame(now, schema))
    assert {(r[0], r[1], r[4], r[5], r[6]) for r in got.collect()} == {
        ("a", "b", 5, 9, "same"), ("b", None, 0, None, "old_answer"), ("b", "a", None, 2, "new_answer"),
        ("old", "a", 1, None, "gone_species"), ("new", None, None, 0, "new_species"),
    }
