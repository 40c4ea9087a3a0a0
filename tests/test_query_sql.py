"""Every query against the DuckDB SQL that states its result, over the same tables."""

from __future__ import annotations

import pytest

from cladewise.plans import distribution_queries, job_queries, listing_queries, occurrence_queries, record_queries, sighting_queries
from cladewise.streaming import jobs as streaming_jobs
from tests.conftest import data_dir
from tests.rows import assert_same_rows

MODULES = (sighting_queries, occurrence_queries, listing_queries, job_queries, record_queries, distribution_queries, streaming_jobs)
CASES = [
    (module, constant[: -len("_SQL")].lower())
    for module in MODULES
    for constant in sorted(vars(module))
    if constant.endswith("_SQL") and not constant.startswith("_")
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
def test_query_matches_its_sql(spark, module, query, folder):
    path = data_dir(folder)
    df = getattr(module, query)(spark, path)
    assert_same_rows(df, path, getattr(module, f"{query.upper()}_SQL"))
