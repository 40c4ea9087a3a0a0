"""Outliers, ranges, linked records and misspelt names against brute-force versions."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import unicodedata

import pyarrow.parquet as pq
import pytest

from cladewise.operators import areas, associations, places
from cladewise.operators.variants import misspelt_names
from cladewise.plans import distribution_queries as queries
from cladewise.schema import LINEAGE_RANKS
from tests.conftest import data_dir

NAMES = ", ".join(f"`{r}` string" for r in LINEAGE_RANKS)


def records(folder: str) -> list[dict]:
    """Each record of the folder once, without absences."""
    rows = {r["gbifid"]: r for r in pq.read_table(os.path.join(data_dir(folder), "occurrences.parquet")).to_pylist()}
    return [r | {"lineage": tuple(r[c] for c in LINEAGE_RANKS)} for r in rows.values() if r["occurrencestatus"] != "ABSENT"]


def placed(rows: list[dict], zero: bool) -> dict[tuple, list[dict]]:
    out = collections.defaultdict(list)
    for r in rows:
        lat, lon = r["decimallatitude"], r["decimallongitude"]
        if None not in (*r["lineage"], lat, lon) and -90 <= lat <= 90 and -180 <= lon <= 180 and (zero or (lat, lon) != (0, 0)):
            out[r["lineage"]].append(r)
    return out


def arc(a: dict, b: dict) -> float:
    p, q, l, m = (math.radians(x) for x in (a["decimallatitude"], b["decimallatitude"], a["decimallongitude"], b["decimallongitude"]))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def brute_outliers(lineages: dict[tuple, list[dict]], reach: float = 1000) -> dict[int, float]:
    far = {}
    for rows in lineages.values():
        for r in rows if len(rows) >= 7 else ():
            nearest = min(arc(r, s) for s in rows if s is not r)
            if nearest > reach:
                far[r["gbifid"]] = nearest
    return far


def greedy_areas(lineages: dict[tuple, list[dict]], most: int) -> list[tuple]:
    cells = collections.defaultdict(set)
    for lineage, rows in lineages.items():
        for r in rows:
            cells[math.floor(r["decimallatitude"]), math.floor(r["decimallongitude"])].add(lineage)
    steps, covered = [], set()
    while len(steps) < most and len(covered) < len(lineages):
        best = min(cells, key=lambda c: (-len(cells[c] - covered), c))
        new = len(cells[best] - covered)
        covered |= cells[best]
        steps.append((len(steps) + 1, *best, new, len(covered)))
    return steps


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_areas_against_a_greedy_choice_over_sets(spark, folder):
    got = [tuple(r) for r in queries.priority_areas(spark, data_dir(folder)).collect()]
    assert got and got == greedy_areas(placed(records(folder), zero=False), 50)


def test_areas_end_when_every_lineage_is_covered(spark):
    # Made-up sightings: at the edges of the map, without a place, and an absence.
    places_of = [("a", 90.0, 180.0, "PRESENT"), ("b", -90.0, -180.0, "PRESENT"), ("c", None, 1.0, "PRESENT"), ("d", 5.0, 5.0, "ABSENT"), ("b", 90.0, 180.0, "PRESENT")]
    rows = [(i, *["x"] * 6, name, lat, lon, status) for i, (name, lat, lon, status) in enumerate(places_of)]
    table = spark.createDataFrame(rows, f"gbifid long, {NAMES}, decimallatitude double, decimallongitude double, occurrencestatus string")
    assert [tuple(r) for r in areas.priority_areas(table).collect()] == [(1, 90, 180, 2, 2)]
    assert areas.priority_areas(table.limit(0)).count() == 0


def test_associations_over_many_blocks(spark, monkeypatch):
    # Made-up sightings: blocks of three lineages and batches of two cells.
    monkeypatch.setattr(associations, "BLOCK", 3)
    monkeypatch.setattr(associations, "CELLS", 2)
    rng = random.Random(4)
    seen = {(name, rng.randrange(-5, 5), rng.randrange(-180, -176)) for name in "abcdefghijklmnop" for _ in range(rng.choice([1, 5, 30]))}
    rows = [(i, *["x"] * 6, name, lat + 0.5, lon + 0.0, None) for i, (name, lat, lon) in enumerate(sorted(seen) * 2)]
    table = spark.createDataFrame(rows, f"gbifid long, {NAMES}, decimallatitude double, decimallongitude double, occurrencestatus string")
    cells = collections.defaultdict(set)
    for name, *cell in seen:
        cells[name].add(tuple(cell))
    total = len(set.union(*cells.values()))
    want = {(a, b, len(cells[a]), len(cells[b]), len(cells[a] & cells[b])) for a, b in itertools.combinations(sorted(cells), 2)}
    want = {w for w in want if w[4] * 8 >= total}
    got = associations.species_associations(table, one_in=8).collect()
    assert len(want) > 5 and len(got) == len(want)
    assert {(r["species"], r["other_species"], r["cells"], r["other_cells"], r["shared_cells"]) for r in got} == want
    assert all(r["ratio"] == pytest.approx(r["shared_cells"] * total / r["cells"] / r["other_cells"]) for r in got)
    assert associations.species_associations(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outliers_against_all_distances(spark, folder):
    want = brute_outliers(placed(records(folder), zero=True))
    got = {r["gbifid"]: r["nearest_km"] for r in queries.spatial_outliers(spark, data_dir(folder)).collect()}
    assert want and got == pytest.approx(want, abs=1e-4)


def test_outliers_across_date_line_and_poles(spark):
    rng = random.Random(3)
    cat = tuple("ABCDEFG")
    spots = [(0.0, 179.9), (0.0, -179.9), (89.9, 10.0), (89.5, -170.0), (-90.0, 0.0), (30.0, 30.0), (30.0, 30.0), (-33.0, 151.0), (45.0, 180.0), (45.0, -180.0)]
    many = [(50 + rng.random(), 8 + rng.random()) for _ in range(300)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    rows = [(i, *kind, *spot, "PRESENT") for i, (kind, spot) in enumerate([(cat, s) for s in spots] + [((*cat[:6], "H"), s) for s in many])]
    rows += [rows[7], (999, *cat[:6], "I", 1.0, 1.0, "PRESENT"), (998, *cat, float("nan"), 1.0, None)]
    df = spark.createDataFrame(rows, f"gbifid long, {NAMES}, decimallatitude double, decimallongitude double, occurrencestatus string")
    as_dicts = [{"gbifid": r[0], "lineage": r[1:8], "decimallatitude": r[8], "decimallongitude": r[9]} for r in set(rows)]
    for reach in (1000, 400):
        want = brute_outliers(placed(as_dicts, zero=True), reach)
        got = {r["gbifid"]: r["nearest_km"] for r in places.spatial_outliers(df, reach).collect()}
        assert len(want) > 3 and got == pytest.approx(want, abs=1e-4)


def hull_area(points: set[tuple[float, float]]) -> float:
    """Gift wrapping, then the area of the triangles from the first corner."""
    if len(points) < 3:
        return 0.0
    side = lambda o, a, b: (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])
    start = here = min(points)
    corners = []
    while not corners or here != start:
        corners.append(here)
        following = next(p for p in points if p != here)
        for p in points:
            turn = side(here, following, p)
            if turn < 0 or (turn == 0 and math.dist(here, p) > math.dist(here, following)):
                following = p
        here = following
    return sum(abs(side(start, a, b)) for a, b in itertools.pairwise(corners)) / 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranges_against_plain_hulls(spark, folder):
    got = {tuple(r[:7]): r[7:] for r in queries.species_ranges(spark, data_dir(folder)).collect()}
    lineages = placed(records(folder), zero=False)
    assert got.keys() == lineages.keys()
    for lineage, rows in lineages.items():
        points = [(6371 * math.radians(r["decimallongitude"]), 6371 * math.sin(math.radians(r["decimallatitude"]))) for r in rows]
        sightings, extent, occupied = got[lineage]
        assert (sightings, occupied) == (len(rows), 4 * len({(x // 2, y // 2) for x, y in points}))
        assert extent == pytest.approx(hull_area(set(points)), rel=1e-9, abs=0.01)


def test_latitude_points_stay_within_their_error(spark):
    groups = collections.defaultdict(list)
    for lineage, rows in placed(records("sf0.01"), zero=False).items():
        for r in rows:
            if r["year"] is not None:
                groups[lineage, r["year"] // 10 * 10].append(r["decimallatitude"])
    found = queries.latitude_shifts(spark, data_dir("sf0.01")).collect()
    middles = {(tuple(r[:7]), r["decade"]): r["middle"] for r in found}
    assert middles.keys() == groups.keys()
    for r in found:
        lineage, values = tuple(r[:7]), groups[tuple(r[:7]), r["decade"]]
        assert r["sightings"] == len(values)
        for share, at in ((5, r["south"]), (50, r["middle"]), (95, r["north"])):
            assert at in values
            assert 100 * sum(v < at for v in values) <= (share + 1) * len(values)
            assert 100 * sum(v > at for v in values) <= (101 - share) * len(values)
        earlier = [d for of, d in middles if of == lineage and d < r["decade"]] if r["shift"] is not None else []
        assert r["shift"] == (r["middle"] - middles[lineage, max(earlier)] if earlier else None)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_related_records_against_all_links(spark, folder):
    rows, blocks = records(folder), collections.defaultdict(list)
    for r in rows:
        if r["institutioncode"] and r["catalognumber"] and r["kingdom"] is not None:
            blocks[r["institutioncode"], r["catalognumber"], r["kingdom"]].append(r)
        if r["recordedby"] and r["eventdate"] and None not in r["lineage"]:
            blocks[r["recordedby"], r["eventdate"].date(), r["lineage"]].append(r)
    group = {}
    links = [(a["gbifid"], b["gbifid"]) for block in blocks.values() for a, b in itertools.combinations(block, 2) if a["datasetkey"] != b["datasetkey"]]
    for a, b in links:
        joined = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(joined, joined))
    dataset = {r["gbifid"]: r["datasetkey"] for r in rows}
    want = {i: (min(g), len(g), len({dataset[j] for j in g})) for i, g in group.items()}
    got = {r[0]: tuple(r[1:]) for r in queries.related_records(spark, data_dir(folder)).collect()}
    assert got == want


def letters_apart(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelt_names_against_all_pairs(spark):
    rng = random.Random(6)
    stems = ["felis catus", "canis lupus", "larus fuscus", "Ärus é", "ab", "x", "larus fuscis"]
    names = {(rng.choice("PQ"), "".join(c for c in stem if rng.random() > 0.08) + rng.choice(["", "", "s", " "])): rng.choice([1, 2, 9, 10, 40, 400]) for stem in stems for _ in range(25)}
    rows = [key for key, n in names.items() for _ in range(n)]
    totals, verbatim = collections.Counter(), {}
    fold = lambda name: "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] == "L")
    for (root, name), n in names.items():
        totals[root, fold(name)] += n
        verbatim[root, fold(name)] = min(verbatim.get((root, fold(name)), (0, "")), (-n, name))
    want = set()
    for (root, word), n in totals.items():
        near = [(letters_apart(word, other), -m, other) for (r, other), m in totals.items() if r == root and m >= 10 * n]
        if near := [x for x in near if 1 <= x[0] <= 2]:
            distance, less, other = min(near)
            want.add((root, verbatim[root, word][1], n, verbatim[root, other][1], -less, distance))
    got = misspelt_names(spark.createDataFrame(rows, "kingdom string, species string"))
    assert len(want) > 20 and set(map(tuple, got.collect())) == want


def test_the_index_of_misspelt_names_is_never_broadcast(spark):
    rows = [("P", "felis catus")] * 20 + [("P", "felis cattus")]
    found = misspelt_names(spark.createDataFrame(rows, "kingdom string, species string"))
    assert [tuple(r) for r in found.collect()] == [("P", "felis cattus", 1, "felis catus", 20, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    joins = [line for line in plan.splitlines() if "Join" in line and "form#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
