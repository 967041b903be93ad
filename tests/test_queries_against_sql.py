"""Check each query that has a reference SQL statement against DuckDB's result for that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.queries import catalog
from tests.helpers import row_multiset, query_duckdb, capture_plans

STATEMENTS = {
    name: statement
    for name, query in catalog().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
SORTED_QUERIES = {
    "platform_status",
    "top_platforms",
    "quarter_ranking",
    "successes_by_os",
    "failures_by_os",
    "rank_locations",
    "order_by",
    "top_k",
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
TABLES_SETTING = "spark.starmart.test.tables"


def check_plan(plan: str) -> None:
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one query on small tables leaves cores idle."""
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, tables: str, data_dir: str):
        # Use a separate session per case to isolate temp views and configuration.
        session = spark.newSession()
        session.conf.set(TABLES_SETTING, tables)
        result_df = catalog()[name](session, data_dir)
        return result_df, result_df.collect()

    def should_check_plan(df) -> bool:
        return df.sparkSession.conf.get(TABLES_SETTING, None) == "awkward"

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(4) as pool:
        capture_plans(monkeypatch, check_plan, should_check_plan)
        yield {
            (tables, name): pool.submit(
                run_query, name, tables, request.getfixturevalue(f"{tables}_dir")
            )
            for tables, name in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(request, results, tables, name):
    result_df, rows = results.pop((tables, name)).result()
    expected = query_duckdb(request.getfixturevalue(f"{tables}_dir"), STATEMENTS[name])

    expected_types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert row_multiset(rows) == row_multiset(expected.fetchall())
    if name in SORTED_QUERIES:
        assert [tuple(row) for row in rows] == expected.fetchall()
    check_plan(result_df._jdf.queryExecution().executedPlan().toString())
