"""Compare the registered jobs with their reference SQL and check their physical plans."""

import inspect

import pytest

from pairwell.plans.registry import JOBS, get_job_sql
from tests.comparing import assert_matches_sql
from tests.sessions import executed_plans, settings

EXACT_JOBS = [name for name in JOBS if get_job_sql(name)]

# Together, these jobs cover every code path specific to large or skewed tables.
JOBS_WITH_LARGE_INPUT_PATHS = [
    "recommend_from_text",
    "top_recommendations",
    "item_audiences",
    "partial_products",
    "quarterly_backtest",
    "rating_biases",
    "cooccurrence_update",
    "filtered_transactions",
    "itemsets_per_shop",
    "watched_itemset_support",
]
MAIN_JOBS = [
    "recommend_from_text",
    "frequent_itemsets_from_text",
    "recommendations",
    "frequent_itemsets",
    "rating_files_audit",
    "transaction_files_audit",
]
CROSS_JOIN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def assert_job_matches_sql(spark, name, tables):
    assert_matches_sql(JOBS[name](spark, tables), get_job_sql(name), tables)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_edge_cases_without_cross_joins(spark, odd_tables, name):
    with executed_plans(spark) as plans:
        assert_job_matches_sql(spark, name, odd_tables)
    assert plans and not [
        join for join in CROSS_JOIN_OPERATORS for plan in plans if join in plan
    ]


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_matches_sql_on_sample_data(spark, small_tables, name):
    assert_job_matches_sql(spark, name, small_tables)


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_INPUT_PATHS)
def test_matches_sql_with_tight_limits(spark, odd_tables, tight_limits, name):
    assert_job_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_job_matches_sql(spark, name, empty_tables)


@pytest.mark.parametrize("name", ["quarterly_backtest", "stream_weekly_item_activity"])
def test_results_are_independent_of_session_time_zone(spark, odd_tables, name):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_job_matches_sql(spark, name, odd_tables)


@pytest.mark.exhaustive
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("name", JOBS)
def test_every_job_in_every_scenario(spark, request, name, tables):
    if tables == "odd_tables":
        request.getfixturevalue("tight_limits")
    data_dir = request.getfixturevalue(tables)
    if get_job_sql(name):
        assert_job_matches_sql(spark, name, data_dir)
    else:
        rows = JOBS[name](spark, data_dir).collect()
        assert tables != "empty_tables" or not rows


def test_every_job_has_a_docstring():
    assert all(inspect.getdoc(job) for job in JOBS.values())
