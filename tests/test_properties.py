"""Random small taxonomies against a brute-force form of the closest-relative definition.

Hundreds of random trees are packed into one input by giving each tree its
own kingdom names; kingdoms never interact, so one Spark job checks them all.
Small name alphabets force homonyms, reused taxon names and ties.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cladewise import (
    closest_relatives,
    level_counts,
    parse_sighting_lines,
    relatives_by_step,
    species_counts,
    top_candidates,
)
from cladewise.schema import LINEAGE_RANKS

LEVELS = LINEAGE_RANKS[:-1]


def random_lines(seed: int, trees: int = 150) -> list[str]:
    """Made-up sightings lines of random small trees."""
    rng = random.Random(seed)
    lines = []
    for t in range(trees):
        kingdoms = [f"T{t}K{k}" for k in range(rng.randint(1, 2))]
        for _ in range(rng.randint(1, 9)):
            path = [rng.choice(kingdoms)] + [rng.choice("ab") for _ in range(5)]
            species = rng.choice(["x", "y", "z", "w", "X", "x "])
            lines += ["\t".join([*path, species])] * rng.randint(1, 4)
    rng.shuffle(lines)
    return lines


def depth(a, b) -> int:
    d = 0
    while d < 6 and a[d] == b[d]:
        d += 1
    return d


def brute_force(lines, pool: str, min_depth: int = 1):
    counts = {}
    for line in lines:
        lineage = tuple(line.split("\t"))
        counts[lineage] = counts.get(lineage, 0) + 1
    genus_size = {}
    for lineage in counts:
        genus_size[lineage[:6]] = genus_size.get(lineage[:6], 0) + 1
    eligible = [c for c in counts if pool == "all" or genus_size[c[:6]] >= 2]
    answers = {}
    for s in counts:
        best = None
        for c in eligible:
            d = depth(s, c)
            if c[0] != s[0] or c[6] == s[6] or d < min_depth:
                continue
            key = (-d, -counts[c], c[6])
            if best is None or key < best[0]:
                best = (key, c, d)
        if best is None:
            answers[s] = (None, None, None, 0)
        else:
            _, c, d = best
            answers[s] = (c[6], LEVELS[d - 1], s[d - 1], counts[c])
    return answers


def spark_answers(df):
    return {
        tuple(r[c] for c in LINEAGE_RANKS): (r["relative"], r["level"], r["taxon"], r["relative_sightings"])
        for r in df.collect()
    }


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("pool", ["congeneric", "all"])
def test_matches_brute_force(spark, seed, pool):
    lines = random_lines(seed)
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    result = closest_relatives(species_counts(parse_sighting_lines(df)), pool=pool)
    got = spark_answers(result)
    assert got == brute_force(lines, pool)
    assert result.count() == len(got)  # one row per distinct lineage


@pytest.mark.parametrize("up_to,min_depth", [("genus", 6), ("family", 5), ("order", 4), ("phylum", 2)])
def test_up_to_matches_brute_force(spark, up_to, min_depth):
    lines = random_lines(7)
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = spark_answers(closest_relatives(species_counts(parse_sighting_lines(df)), up_to=up_to))
    assert got == brute_force(lines, "congeneric", min_depth)


def test_steps_match_brute_force_and_never_change_a_set_answer(spark):
    lines = random_lines(11)
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    rows = relatives_by_step(species_counts(parse_sighting_lines(df))).collect()
    by_step = {}
    for r in rows:
        by_step.setdefault(r["step"], {})[tuple(r[c] for c in LINEAGE_RANKS)] = (
            r["relative"], r["level"], r["taxon"], r["relative_sightings"]
        )
    for d, step in enumerate(LEVELS, start=1):
        assert by_step[step] == brute_force(lines, "congeneric", d)
    for lineage, answer in by_step["genus"].items():
        if answer[0] is not None:
            assert all(by_step[s][lineage] == answer for s in LEVELS)


def test_independent_of_row_order_and_partitioning(spark):
    lines = random_lines(5)
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    base = spark_answers(closest_relatives(species_counts(parse_sighting_lines(df))))
    for n in (1, 3, 17):
        shuffled = df.repartition(n)
        assert spark_answers(closest_relatives(species_counts(parse_sighting_lines(shuffled)))) == base


def test_level_counts_add_up_to_lineages(spark):
    lines = random_lines(9)
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    counts = species_counts(parse_sighting_lines(df))
    total = sum(r["n_species"] for r in level_counts(closest_relatives(counts)).collect())
    assert total == counts.count()


def test_top_candidates_match_brute_force(spark):
    lines = random_lines(13)
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {
        (r["depth"], tuple(r["prefix"]), r["position"]): (r["species"], r["sightings"])
        for r in top_candidates(species_counts(parse_sighting_lines(df))).collect()
    }
    counts = {}
    for line in lines:
        lineage = tuple(line.split("\t"))
        counts[lineage] = counts.get(lineage, 0) + 1
    genus_size = {}
    for lineage in counts:
        genus_size[lineage[:6]] = genus_size.get(lineage[:6], 0) + 1
    want = {}
    for d in range(1, 7):
        per_taxon = {}
        for lineage, n in counts.items():
            if genus_size[lineage[:6]] < 2:
                continue
            names = per_taxon.setdefault(lineage[:d], {})
            names[lineage[6]] = max(names.get(lineage[6], 0), n)
        for prefix, names in per_taxon.items():
            ranked = sorted(names.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
            for position, (name, n) in enumerate(ranked, start=1):
                want[(d, prefix, position)] = (name, n)
    assert got == want


@pytest.mark.parametrize("pool", ["congeneric", "all"])
def test_salted_joins_give_the_same_answers(spark, pool):
    lines = random_lines(17)
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    counts = species_counts(parse_sighting_lines(df))
    got = spark_answers(closest_relatives(counts, pool=pool, skew="salt", max_share=0.01))
    assert got == brute_force(lines, pool)


def test_any_hierarchy_depth(spark):
    # A made-up three-level catalogue: department, category, item.
    ranks = ["department", "category", "item"]
    rng = random.Random(23)
    rows = []
    for _ in range(400):
        rows.append((rng.choice(["D1", "D2", "D3"]), rng.choice(["c1", "c2", "c3", "c4"]),
                     rng.choice(["i1", "i2", "i3", "i4", "i5"]), rng.randint(1, 6)))
    counts = spark.createDataFrame(rows, "department string, category string, item string, n long")
    counts = counts.groupBy(*ranks).agg(F.sum("n").alias("sightings"))
    table = {tuple(r[c] for c in ranks): r["sightings"] for r in counts.collect()}
    per_category = {}
    for lineage in table:
        per_category[lineage[:2]] = per_category.get(lineage[:2], 0) + 1
    for pool in ("congeneric", "all"):
        got = {
            tuple(r[c] for c in ranks): (r["relative"], r["level"], r["taxon"], r["relative_sightings"])
            for r in closest_relatives(counts, ranks=ranks, pool=pool).collect()
        }
        want = {}
        for s in table:
            best = None
            for c, n in table.items():
                if c[0] != s[0] or c[2] == s[2] or (pool == "congeneric" and per_category[c[:2]] < 2):
                    continue
                d = 2 if c[1] == s[1] else 1
                key = (-d, -n, c[2])
                if best is None or key < best[0]:
                    best = (key, c, d)
            if best is None:
                want[s] = (None, None, None, 0)
            else:
                _, c, d = best
                want[s] = (c[2], ranks[d - 1], s[d - 1], table[c])
        assert got == want
