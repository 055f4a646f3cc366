"""Check physical plans for properties that matter at scale: shuffle counts, filter pushdown and column pruning."""

import re

import pytest

from quayside.chain import queries as chain
from quayside.chain.normalize import transaction_rows
from quayside.clickstream import queries as clickstream
from quayside.flights import queries as flights
from tests.support import get_physical_plan

# (maximum shuffles, expected scans) for each report.
BUDGETS = {
    flights.carrier_delay_counts: (1, 1),
    flights.carrier_scorecard: (1, 1),
    flights.best_connected_cities: (3, 1),
    clickstream.traffic_overview: (1, 1),
    clickstream.rolling_active_users: (2, 1),
    clickstream.session_event_context: (1, 1),
    clickstream.peak_concurrent_sessions: (4, 1),
    clickstream.repeat_checkout_sessions: (2, 1),
    clickstream.purchase_funnel: (3, 1),
    clickstream.campaign_funnel: (3, 1),
    clickstream.cohort_retention_matrix: (3, 1),
    chain.latest_transactions: (1, 1),
}


def get_plan_nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_plan_details(plan: str, label: str) -> str:
    return " ".join(re.findall(rf"^{label}: (.*)$", plan, re.MULTILINE))


@pytest.mark.parametrize("job", BUDGETS, ids=lambda job: job.__name__)
def test_reports_run_in_jvm_within_shuffle_and_scan_budgets(spark, sample_tables, job):
    nodes = get_plan_nodes(get_physical_plan(job(spark, sample_tables)))
    max_shuffles, expected_scans = BUDGETS[job]
    assert (
        nodes.count("Exchange") <= max_shuffles
        and nodes.count("Scan") == expected_scans
    )
    assert not [
        node for node in nodes if re.search("Python|Arrow|Join|Cartesian", node)
    ]


def test_year_and_delay_filters_are_pushed_down(spark, sample_tables):
    plan = get_physical_plan(flights.top_delay_airports(spark, sample_tables))
    filters = get_plan_details(plan, "PushedFilters")
    assert (
        "GreaterThanOrEqual(flightdate,2000-01-01)" in filters
        and "GreaterThan(depdelay,10)" in filters
    )
    assert (
        get_plan_details(plan, "ReadSchema")
        == "struct<flightdate:date,origin:string,depdelay:bigint>"
    )
    assert "TakeOrderedAndProject" in get_plan_nodes(plan)


def test_session_filter_is_pushed_down(spark, sample_tables):
    plan = get_physical_plan(
        clickstream.first_buying_session_trace(spark, sample_tables)
    )
    assert "EqualTo(sessionid," in get_plan_details(plan, "PushedFilters")


@pytest.mark.parametrize(
    "job", [chain.top_balances, chain.unspent_outputs], ids=lambda job: job.__name__
)
def test_unused_script_and_witness_columns_are_pruned(spark, sample_tables, job):
    read_schema = get_plan_details(
        get_physical_plan(job(spark, sample_tables)), "ReadSchema"
    )
    assert (
        "address" in read_schema
        and "script" not in read_schema
        and "witness" not in read_schema
    )


@pytest.mark.parametrize(
    "job",
    [chain.disassemble_scripts, chain.opcode_usage, chain.script_templates],
    ids=lambda job: job.__name__,
)
def test_scripts_are_parsed_once_after_deduplication(spark, sample_tables, job):
    nodes = get_plan_nodes(get_physical_plan(job(spark, sample_tables)))
    assert nodes.count("ArrowEvalPython") == 1 and nodes.index(
        "Exchange"
    ) < nodes.index("ArrowEvalPython")


def test_normalization_does_not_shuffle(spark, sample_tables):
    assert "Exchange" not in get_plan_nodes(
        get_physical_plan(
            transaction_rows(chain.read_transactions(spark, sample_tables))
        )
    )


def test_script_asm_column_is_pruned(spark, sample_tables):
    plan = get_physical_plan(
        transaction_rows(chain.read_transactions(spark, sample_tables))
    )
    assert (
        "script_hex" in get_plan_details(plan, "ReadSchema")
        and "script_asm" not in plan
    )
