"""Compare each built-in query with its equivalent SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shelfline.queries.registry import all_queries, get_equivalent_sql
from tests.building import LARGE_SCALE_CONF, settings
from tests.comparing import (
    assert_same_rows,
    run_sql,
    get_sql_types,
    collect_sorted_tuples,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future with the dtypes and rows of each selected test case.

    Queries run concurrently because a small query leaves most cores idle. The edge-case ("odd") tables are queried
    with a large-cluster Spark configuration.
    """
    large_scale_session = spark.newSession()

    def run_query(name: str, tables: str) -> tuple[list[tuple[str, str]], list[tuple]]:
        df = QUERIES[name](
            large_scale_session if tables == "odd" else spark, folders[tables]
        )
        return df.dtypes, collect_sorted_tuples(df)

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with settings(large_scale_session, LARGE_SCALE_CONF), ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(results, folders, name, tables):
    dtypes, rows = results[name, tables].result()
    sql = get_equivalent_sql(QUERIES[name])
    expected_columns, expected_rows = run_sql(folders[tables], sql)
    assert dtypes == list(zip(expected_columns, get_sql_types(folders[tables], sql)))
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_handles_empty_tables(results, name, tables):
    _, rows = results[name, tables].result()
    assert rows == []
