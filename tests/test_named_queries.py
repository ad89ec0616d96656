"""Compare each named query that has an exact result against its reference SQL."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from keyweave.plans import sizing
from keyweave.plans.catalog import discover_queries
from keyweave.session import SLICE_ROWS_CONF
from tests.executions import recording
from tests.support import TINY_SLICE_ROWS, assert_matches_sql, fetch_sql_rows

QUERIES = discover_queries()

# Estimates, models and partition assignment have no single correct result and are tested separately.
EXACT_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ != sizing.__name__ and name != "publish_inputs_job"
]

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


def check(spark, folder, name):
    query = QUERIES[name]
    reference_sql = getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper()
    )
    assert fetch_sql_rows(
        folder, f"SELECT 1 FROM ({reference_sql})"
    ), "these tables do not exercise it"
    result_df = query(spark, folder)
    assert_matches_sql(result_df, reference_sql, folder)
    assert not UNSCALABLE_OPERATORS.search(
        result_df._jdf.queryExecution().simpleString()
    )


@pytest.fixture(scope="module")
def checks(request, spark, data_root, awkward_fleet):
    """Run the selected checks concurrently, since a single small query leaves most cores idle."""
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(SLICE_ROWS_CONF, TINY_SLICE_ROWS)
    setups = {
        "sample": (spark, f"{data_root}/sf0.001"),
        "awkward": (hot_key_session, awkward_fleet),
    }
    selected = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=3)
    with recording(spark) as executions:
        yield {
            (dataset, name): pool.submit(check, *setups[dataset], name)
            for dataset, name in selected
        }
        pool.shutdown(cancel_futures=True)
    # Also check plans executed inside jobs and micro-batches, which the result's plan does not include.
    assert [
        plan for plan in executions.plans if UNSCALABLE_OPERATORS.search(plan)
    ] == []


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_reference_sql(checks, tables, name):
    checks[tables, name].result()


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in docs_text] == []


def test_scans_push_down_topic_filter_and_prune_columns(spark, data_root, capsys):
    QUERIES["keys_split_across_partitions"](spark, f"{data_root}/sf0.001").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*In\(topic", plan)
    assert "value_bytes" not in plan


def test_changelog_branches_reuse_shuffle_exchange(spark, data_root, capsys):
    changelog_df = QUERIES["fk_join_changelog"](spark, f"{data_root}/sf0.001")
    changelog_df.collect()
    changelog_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
