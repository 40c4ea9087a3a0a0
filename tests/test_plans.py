"""Physical-plan checks: pruned and filtered scans, no Python in the hot path, no pair blow-ups."""

from __future__ import annotations

import json

import pytest

from cladewise.plans import listing_queries, occurrence_queries, sighting_queries
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

QUERIES = [
    (module, name)
    for module in (sighting_queries, occurrence_queries, listing_queries)
    for name in sorted(vars(module))
    if not name.startswith("_") and name.islower() and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def final_plan(df) -> str:
    """The adaptive plan as it ran, after an action."""
    df.collect()
    return plan_of(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_no_cartesian_products_or_python(spark, module, name):
    plan = plan_of(getattr(module, name)(spark, data_dir("sf0.001")))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans a {operator}"


def test_occurrence_scan_reads_only_the_ranks_and_pushes_null_tests(spark):
    df = occurrence_queries.closest_relative_from_occurrences(spark, data_dir("sf0.001"))
    plan = formatted_plan(df)
    schemas = [line.strip() for line in plan.split("\n") if line.strip().startswith("ReadSchema:")]
    assert schemas
    for schema in schemas:
        assert schema == ("ReadSchema: struct<kingdom:string,phylum:string,class:string,order:string,"
                          "family:string,genus:string,species:string>")
    pushed = [line for line in plan.split("\n") if line.strip().startswith("PushedFilters:")]
    assert pushed and all("IsNotNull(species)" in line and "IsNotNull(kingdom)" in line for line in pushed)


RELATIVE_QUERIES = [
    (occurrence_queries, "closest_relative_from_occurrences"),
    (occurrence_queries, "closest_relative_all_from_occurrences"),
    (occurrence_queries, "occurrences_to_level_counts"),
    (sighting_queries, "closest_relative"),
    (sighting_queries, "closest_relative_all"),
    (sighting_queries, "relative_up_to_genus"),
    (sighting_queries, "relative_up_to_class"),
    (sighting_queries, "relative_by_step"),
    (sighting_queries, "pool_differences"),
    (sighting_queries, "unresolved_lineages"),
]


@pytest.mark.parametrize("module,name", RELATIVE_QUERIES, ids=[n for _, n in RELATIVE_QUERIES])
def test_raw_records_are_scanned_and_shuffled_once(spark, module, name):
    plan = final_plan(getattr(module, name)(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


def test_top_two_is_limited_before_the_shuffle(spark):
    plan = plan_of(sighting_queries.closest_relative(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_counting_combines_before_the_shuffle(spark):
    plan = plan_of(occurrence_queries.species_counts_from_occurrences(spark, data_dir("sf0.001")))
    assert "partial_count" in plan


def unpartitioned_windows(df) -> int:
    """Window operators with no partition columns in the physical plan: they run in a single task."""
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return sum(1 for node in nodes if node["class"].endswith("WindowExec") and not node.get("partitionSpec"))


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_windows_are_partitioned(spark, module, name):
    df = getattr(module, name)(spark, data_dir("sf0.001"))
    if name == "top_sighted_lineages":
        # Numbering the twenty rows left after the per-task top-20 is the one single-task window.
        assert unpartitioned_windows(df) == 1
        assert "TakeOrderedAndProject(limit=20" in plan_of(df)
        return
    assert unpartitioned_windows(df) == 0, f"{name} runs a window in one task"
