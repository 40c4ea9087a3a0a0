"""Reports on random made-up taxonomies, against their definitions in plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from cladewise.operators import counts as counting
from cladewise.operators import reports
from cladewise.operators.parse import count_lines, count_sighting_lines, malformed_counted_lines, malformed_sighting_lines
from cladewise.operators.relatives import closest_relatives
from cladewise.schema import LINEAGE_RANKS
from tests.rows import rows_of
from tests.test_jobs import text_lines
from tests.test_properties import brute_force, random_lines

LINES = random_lines(31)
COUNTS = Counter(tuple(line.split("\t")) for line in LINES)
ANSWERS = {pool: brute_force(LINES, pool) for pool in ("congeneric", "all")}
RANK_COLUMNS = ", ".join(f"`{r}` string" for r in LINEAGE_RANKS)


@pytest.fixture(scope="module")
def counts(spark):
    return count_sighting_lines(spark.createDataFrame([(line,) for line in LINES], "line string"))


@pytest.fixture(scope="module")
def records(spark):
    """Made-up occurrence records: three publishers, repeated ids, and some without a species."""
    rng = random.Random(5)
    rows = [(i, rng.choice(["d1", "d2", "d2", "d3"]), *line.split("\t")) for i, line in enumerate(LINES)]
    rows += rng.sample(rows, 60) + [(-i, "d3", *row[2:8], None) for i, row in enumerate(rows[:40], start=1)]
    return rows, spark.createDataFrame(rows, f"gbifid long, datasetkey string, {RANK_COLUMNS}")


def test_unresolved_lineages(counts):
    want = Counter((*s, COUNTS[s]) for s, answer in ANSWERS["congeneric"].items() if answer[0] is None)
    assert want and rows_of(reports.unresolved_lineages(counts)) == want


def test_pool_differences(counts):
    short = lambda answer: (answer[0], answer[1], answer[3])
    pairs = {s: (short(ANSWERS["congeneric"][s]), short(ANSWERS["all"][s])) for s in COUNTS}
    want = Counter((*s, *a, *b) for s, (a, b) in pairs.items() if a != b)
    assert want and rows_of(reports.pool_differences(counts)) == want


@pytest.mark.parametrize("pool", ["congeneric", "all"])
def test_level_counts_without_relatives(counts, pool):
    levels = Counter((s[0], answer[1] or "None") for s, answer in ANSWERS[pool].items())
    assert rows_of(reports.lineage_level_counts(counts, pool=pool, by=["kingdom"])) == Counter((*k, n) for k, n in levels.items())
    assert rows_of(reports.lineage_level_counts(counts, pool=pool)) == rows_of(reports.level_counts(closest_relatives(counts, pool=pool)))


def test_kingdom_resolution_summary(counts):
    want = Counter()
    for kingdom in {s[0] for s in COUNTS}:
        inside = [s for s in COUNTS if s[0] == kingdom]
        found = {pool: Counter(ANSWERS[pool][s][1] for s in inside) for pool in ANSWERS}
        above = {pool: sum(n for level, n in levels.items() if level not in (None, "genus")) for pool, levels in found.items()}
        row = (kingdom, len(inside), sum(COUNTS[s] for s in inside), found["congeneric"]["genus"])
        want[(*row, above["congeneric"], found["congeneric"][None], above["all"], found["all"][None])] += 1
    assert rows_of(reports.kingdom_resolution_summary(counts)) == want


def test_relative_popularity(counts):
    taken = [answer for answer in ANSWERS["congeneric"].values() if answer[0]]
    want = Counter(
        (name, sum(a[0] == name for a in taken), sum(a[0] == name and a[1] == "genus" for a in taken)) for name in {a[0] for a in taken}
    )
    assert rows_of(reports.relative_popularity(closest_relatives(counts))) == want


def test_taxon_totals(counts):
    taxa = defaultdict(list)
    for s in COUNTS:
        for depth in range(1, 7):
            taxa[depth, s[:depth]].append(s)
    want = Counter((*taxon, sum(COUNTS[s] for s in inside), len(inside), len({s[6] for s in inside})) for taxon, inside in taxa.items())
    assert rows_of(counting.taxon_totals(counts)) == want


def test_reused_names(counts):
    paths = defaultdict(set)
    for s in COUNTS:
        for i in range(1, 7):
            paths[i, s[i]].add(s[:i])
    sightings = lambda i, name: sum(n for s, n in COUNTS.items() if s[i] == name)
    reused = {key: len(found) for key, found in paths.items() if len(found) > 1}
    want = Counter((LINEAGE_RANKS[i], name, n, sightings(i, name)) for (i, name), n in reused.items())
    assert rows_of(counting.taxon_name_reuse(counts)) == want
    assert rows_of(counting.homonyms(counts)) == Counter(row[1:] for row in want if row[0] == "species")


def test_genus_reports(counts):
    genera = defaultdict(list)
    for s in COUNTS:
        genera[s[:6]].append(s)
    lone = Counter((*inside[0], COUNTS[inside[0]]) for inside in genera.values() if len(inside) == 1)
    assert rows_of(counting.monotypic_genera(counts)) == lone
    pairs = Counter()
    for genus, inside in genera.items():
        peers = [COUNTS[b] for _ in inside for b in inside]
        pairs[(*genus, len(inside), len(peers), sum(COUNTS[s] for s in inside), sum(peers))] += 1
    assert rows_of(counting.genus_peer_summary(counts)) == pairs


def test_top_lineages(counts):
    order = sorted(COUNTS, key=lambda s: (-COUNTS[s], s[6], s[:6]))[:20]
    assert [tuple(r) for r in counting.top_lineages(counts).orderBy("position").collect()] == [
        (i, *s, COUNTS[s]) for i, s in enumerate(order, start=1)
    ]


def test_record_reports(records):
    rows, df = records
    complete = [row for row in rows if row[8] is not None]
    once = Counter(row[2:] for row in set(complete))
    assert rows_of(counting.distinct_record_counts(df)) == Counter((*s, n) for s, n in once.items())
    of = lambda table, key: [row for row in table if row[1] == key]
    want = Counter((key, len(of(rows, key)), len(of(complete, key)), len({r[2:] for r in of(complete, key)})) for key in ("d1", "d2", "d3"))
    assert rows_of(counting.dataset_contributions(df)) == want


def test_relative_stability(records):
    rows, df = records
    complete = [row for row in rows if row[8] is not None]
    largest = min(("d1", "d2", "d3"), key=lambda key: (-sum(row[1] == key for row in complete), key))
    full = brute_force(["\t".join(row[2:]) for row in complete], "congeneric")
    reduced = brute_force(["\t".join(row[2:]) for row in complete if row[1] != largest], "congeneric")
    want = Counter()
    for s, answer in full.items():
        other = reduced.get(s, (None, None))
        want[(*s, *answer[:2], *other[:2], largest, answer[:2] != other[:2])] += 1
    assert rows_of(reports.relative_stability(df.filter("species is not null").select("datasetkey", *LINEAGE_RANKS))) == want


@pytest.mark.parametrize("lineage,n", [(["K", "P", None, "O", "F", "G", "s"], 1), (list("KPCOFGs"), None), (list("KPCOFGs"), -1)])
def test_invalid_counts_stop_the_job(spark, lineage, n):
    table = spark.createDataFrame([(*"KPCOFGt", 3), (*lineage, n)], f"{RANK_COLUMNS}, sightings long")
    with pytest.raises(Exception, match="a name at every rank"):
        closest_relatives(table).collect()


def test_malformed_lines_keep_their_number(spark):
    # Made-up lines, most of them deliberately malformed; the blank one fills more than two blocks.
    lines = spark.createDataFrame([("",)] * 20_001 + [("A\tP",)] * 3 + [("\t".join("KPCOFGs"),)], "line string")
    assert rows_of(malformed_counted_lines(count_lines(lines))) == rows_of(malformed_sighting_lines(lines))


def test_commands_set_unreadable_lines_aside(spark, scratch_dir):
    from cladewise.__main__ import main

    # Made-up lines, one of each file deliberately malformed.
    path = lambda name: os.path.join(scratch_dir, name)
    spark.createDataFrame([("A\tP\tC\tO\tF\tG\ts",), ("A\tP",)], "line string").write.text(path("sightings"))
    assert main(["stream-relatives", path("sightings"), path("table"), path("progress"), "--malformed-out", path("bad")]) == 0
    assert [tuple(r) for r in spark.read.parquet(path("bad")).collect()] == [("A\tP", "too_few_fields")]
    spark.createDataFrame([("i\t\t\t0",), ("broken",)], "line string").write.text(path("listing"))
    assert main(["reports", path("listing"), path("levels"), path("none"), "--malformed-out", path("bad_listing")]) == 0
    assert text_lines(path("bad_listing")) == ["broken\tfield_count"]
