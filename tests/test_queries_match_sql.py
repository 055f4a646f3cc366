"""Check each job that reads a directory of tables against its reference SQL, on sample and edge-case data."""

from functools import partial

import pytest

from quayside.chain import queries as chain
from quayside.chain import sql as chain_sql
from quayside.chain import studies as chain_studies
from quayside.chain import studies_sql as chain_studies_sql
from quayside.clickstream import queries as clickstream
from quayside.clickstream import sessions, traffic
from quayside.clickstream import sql as clickstream_sql
from quayside.clickstream import studies as clickstream_studies
from quayside.clickstream import studies_sql as clickstream_studies_sql
from quayside.datasets import queries as datasets
from quayside.datasets import sql as datasets_sql
from quayside.flights import queries as flights
from quayside.flights import sql as flights_sql
from quayside.flights import studies as flights_studies
from quayside.flights import studies_sql as flights_studies_sql
from quayside.samples import queries as samples
from quayside.samples import sql as samples_sql
from tests.support import assert_matches_sql, run_sql

MODULES = [
    (chain, chain_sql),
    (chain_studies, chain_studies_sql),
    (clickstream, clickstream_sql),
    (clickstream_studies, clickstream_studies_sql),
    (flights, flights_sql),
    (flights_studies, flights_studies_sql),
    (samples, samples_sql),
]

QUERIES_WITH_IDS = {
    chain.script_dictionary: chain_sql.SCRIPT_DICTIONARY,
    chain.wallet_totals: chain_sql.WALLET_TOTALS,
    chain.witness_dictionary: chain_sql.WITNESS_DICTIONARY,
}

# Most SQL constants are matched to their job by name; the exceptions are listed explicitly.
EXACT_QUERIES = {
    getattr(job_module, name.lower()): statement
    for job_module, sql_module in MODULES
    for name, statement in vars(sql_module).items()
    if name.isupper()
    and getattr(getattr(job_module, name.lower(), None), "__module__", None)
    == job_module.__name__
    if statement not in QUERIES_WITH_IDS.values()
} | {
    chain.coin_spend_depth: chain_sql.SPEND_DEPTHS,
    chain.disassemble_scripts: chain_sql.DISASSEMBLED_SCRIPTS,
    chain.normalize_transactions: chain_sql.NORMALIZED_TRANSACTIONS,
    chain.table_size_report: chain_sql.TABLE_SIZES,
    clickstream.hits_table_load: clickstream_sql.MONTHLY_CONTENTS,
    datasets.dataset_dump: datasets_sql.DUMPED_PARTITIONS,
    datasets.dataset_round_trip: datasets_sql.COPIED_WEATHER,
    datasets.nested_table_round_trip: datasets_sql.COPIED_PRODUCT_LINES,
    flights.flights_partition_scan: flights_sql.FLIGHTS_OF_JANUARY_2000,
    flights.flights_schema_violations: flights_sql.SCHEMA_VIOLATIONS,
    flights.flights_table_load: flights_sql.ACCEPTED_FLIGHTS,
    flights.partitioned_csv_export: flights_sql.EXPORT_BY_CITY,
}

ACTIVITY_COLUMNS = ("users_today", "users_last_week", "users_last_month")
DISTINCT_COUNT_COLUMNS = (
    "users",
    "sessions",
    "ips",
    "agents",
    "logins",
    "products",
    "categories",
)
APPROXIMATE_QUERIES = {
    clickstream.active_users: (clickstream_sql.EXACT_ACTIVE_USERS, ACTIVITY_COLUMNS),
    clickstream.page_type_profile: (
        clickstream_sql.EXACT_PAGE_TYPE_PROFILE,
        ("subpages", "users"),
    ),
    clickstream.rolling_active_users: (
        clickstream_sql.EXACT_ROLLING_ACTIVE_USERS,
        ACTIVITY_COLUMNS,
    ),
    clickstream.traffic_overview: (
        clickstream_sql.EXACT_TRAFFIC_OVERVIEW,
        DISTINCT_COUNT_COLUMNS,
    ),
    clickstream.traffic_profile: (
        clickstream_sql.EXACT_TRAFFIC_PROFILE,
        DISTINCT_COUNT_COLUMNS,
    ),
    clickstream_studies.daily_visitors: (
        clickstream_studies_sql.EXACT_DAILY_VISITORS,
        DISTINCT_COUNT_COLUMNS,
    ),
    clickstream_studies.products_shown: (
        clickstream_studies_sql.EXACT_PRODUCTS_SHOWN,
        DISTINCT_COUNT_COLUMNS,
    ),
}

HOT_KEY_QUERIES = [
    chain.address_clusters,
    chain.coin_spend_depth,
    chain.normalize_transactions,
    chain.resolved_legs,
    chain.unspent_outputs,
    clickstream.fast_clicker_trace,
    clickstream.purchase_before_checkout_trace,
    clickstream.session_event_context,
    clickstream_studies.orders_with_customer_totals,
    clickstream_studies.return_gaps,
    flights.flights_partition_scan,
]

# Sort keys for reports with a guaranteed row order; a "-" prefix means descending.
ORDERED_QUERIES = {
    clickstream.category_sales: "-sales category",
    clickstream.first_buying_session_trace: "timestamp path1 path2",
    clickstream.purchased_categories: "-lines category",
    clickstream.purchases_by_weekday: "week_day",
    clickstream.top_exit_pages: "-sessions last_url",
    clickstream.top_referrers: "-hits ref_domain",
    flights.all_time_best_connected: "-origin_cities destcityname",
    flights.carrier_scorecard: "-rate carrier",
    flights.carriers_delayed_in_years: "-delayed_pct carrier",
    flights.delays_by_weekday: "-delayed",
    flights.flights_by_weekday: "-flights",
    flights.top_delay_airports: "-delayed origin",
    flights.top_routes: "-flights origincityname destcityname",
    flights.yearly_delay_pct: "year",
    flights_studies.days_by_delay: "-delay_minutes flightdate",
}


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", list(jobs), ids=lambda job: job.__name__)


@parametrize_jobs(EXACT_QUERIES)
def test_exact_queries_match_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables), EXACT_QUERIES[job], tables)


@parametrize_jobs(APPROXIMATE_QUERIES)
def test_approximate_queries_match_sql_within_tolerance(spark, tables, job):
    statement, approximate_cols = APPROXIMATE_QUERIES[job]
    assert_matches_sql(
        job(spark, tables), statement, tables, estimated=approximate_cols
    )


@parametrize_jobs(ORDERED_QUERIES)
def test_ordered_queries_return_sorted_rows(spark, sample_tables, job):
    rows = job(spark, sample_tables).collect()
    sort_keys = ORDERED_QUERIES[job].split()
    assert rows == sorted(
        rows,
        key=lambda row: [
            -row[key[1:]] if key[0] == "-" else row[key] for key in sort_keys
        ],
    )


@pytest.mark.parametrize(
    "report, statement",
    [
        (traffic.overview, clickstream_sql.EXACT_TRAFFIC_OVERVIEW),
        (traffic.profile, clickstream_sql.EXACT_TRAFFIC_PROFILE),
        (traffic.page_type_profile, clickstream_sql.EXACT_PAGE_TYPE_PROFILE),
        (
            partial(traffic.active_users, anchor=clickstream.REPORT_DAY),
            clickstream_sql.EXACT_ACTIVE_USERS,
        ),
    ],
    ids=["overview", "profile", "page_type_profile", "active_users"],
)
def test_exact_distinct_counts_match_sql(spark, odd_tables, report, statement):
    assert_matches_sql(
        report(clickstream.read_hits(spark, odd_tables), exact=True),
        statement,
        odd_tables,
    )


@parametrize_jobs(QUERIES_WITH_IDS)
def test_id_tables_match_sql_and_reserve_zero_for_empty_key(spark, tables, job):
    result_df = job(spark, tables)
    assert_matches_sql(result_df, QUERIES_WITH_IDS[job], tables, ignored=["id"])
    assert all((row.id == 0) == (row[0] == "") for row in result_df.collect())


@parametrize_jobs(HOT_KEY_QUERIES)
def test_splitting_hot_keys_preserves_results(
    spark, odd_tables, hot_keys, monkeypatch, job
):
    monkeypatch.setattr(sessions, "MAX_BROADCAST_SESSIONS", 0)
    assert_matches_sql(job(spark, odd_tables), EXACT_QUERIES[job], odd_tables)


def test_storage_stats_match_sql(spark, tables):
    stats_df = datasets.table_storage_stats(spark, tables)
    assert_matches_sql(
        stats_df,
        datasets_sql.STORED_PARTITIONS,
        tables,
        ignored=["files", "bytes", "readable_size"],
    )
    assert all(row.files > 0 and row.bytes > 0 for row in stats_df.collect())


@pytest.mark.parametrize("split", [False, True], ids=["whole", "split"])
def test_time_on_page_quantiles_are_within_rank_tolerance(
    spark, tables, request, split
):
    if split:
        request.getfixturevalue("hot_keys")
    seconds_by_page = (
        run_sql(clickstream_sql.TIMES_ON_PAGE, tables)
        .to_pandas()
        .groupby("path1")["seconds"]
    )
    rows = clickstream.time_on_page_quantiles(spark, tables).collect()
    assert {
        row.path1: row.timed_hits for row in rows
    } == seconds_by_page.size().to_dict()
    for row in rows:
        seconds = seconds_by_page.get_group(row.path1)
        for quantile, estimate in zip((0.05, 0.2, 0.5, 0.95), row[2:], strict=True):
            assert (seconds == estimate).any()
            assert (seconds < estimate).mean() <= quantile + 0.01 and (
                seconds <= estimate
            ).mean() >= quantile - 0.01


def test_sampled_users_retain_all_activity(spark, tables):
    all_users = {
        tuple(row.values())
        for row in run_sql(clickstream_sql.ACTIVITY_PER_USER, tables).to_pylist()
    }
    sample = {tuple(row) for row in clickstream.sampled_users(spark, tables).collect()}
    assert sample <= all_users
    assert abs(len(sample) - 0.1 * len(all_users)) <= 1.5 * len(all_users) ** 0.5


def test_output_lookup_by_sql_computed_ids(spark, tables):
    result_df = chain.outputs_looked_up(spark, tables)
    assert_matches_sql(
        result_df,
        chain_sql.OUTPUTS_PER_PAIR,
        tables,
        ignored=["address_id", "script_id"],
    )
    assert (
        result_df.where(
            "(address = '') != (address_id = 0) OR (script_hex = '') != (script_id = 0)"
        ).count()
        == 0
    )
