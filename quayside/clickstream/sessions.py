"""Session analytics: event ordering, entry and exit pages, and concurrency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    size,
    struct,
    unix_seconds,
    when,
)

from quayside.clickstream.schema import HIT_ORDER, PAGE_HITS, on_page, url
from quayside.functions.dates import seconds_between, utc_hour
from quayside.functions.text import null_to_empty, text_bar
from quayside.operators.ordering import number_events
from quayside.operators.overlap import compute_peak_overlap
from quayside.operators.quantiles import compute_quantiles
from quayside.operators.selection import top_k
from quayside.operators.skew import estimate_salt_factor, salted_join
from quayside.operators.totals import AggregateSpec
from quayside.plans.layout import spread_by_range
from quayside.plans.scratch import ScratchStore
from quayside.plans.sizing import estimate_write_tasks

DURATION_LEVELS = (0.05, 0.2, 0.5, 0.95)
MAX_BROADCAST_SESSIONS = 1_000_000


def get_session_trace(hits: DataFrame, sessionid: int | None) -> DataFrame:
    """Return one session's hits ordered by time, replacing the products array with its size."""
    other_cols = [
        name
        for name in PAGE_HITS.schema.names
        if name not in ("sessionid", "timestamp", "products")
    ]
    session_hits = hits.filter(col("sessionid") == sessionid).select(
        "sessionid", "timestamp", *other_cols, size("products").alias("product_count")
    )
    return spread_by_range(
        session_hits, HIT_ORDER, estimate_write_tasks(session_hits)
    ).sortWithinPartitions(*HIT_ORDER)


def add_event_context(hits: DataFrame) -> DataFrame:
    """Enrich each hit with its event number, time on page, and the session's event count and order ID.

    This is a daily report, so sessions are split at midnight. The order ID is the first purchase's Unix time in hex.
    """
    keys = ["sessionid", "date"]
    aggregates = {
        "events_count": AggregateSpec(F.sum, lit(1)),
        "purchased_at": AggregateSpec(
            F.min, when(on_page("purchase"), col("timestamp"))
        ),
    }
    numbered_hits = number_events(
        hits.select(*keys, *HIT_ORDER),
        keys,
        HIT_ORDER,
        estimate_salt_factor(hits, keys),
        aggregates,
    )
    return numbered_hits.select(
        "date",
        "sessionid",
        "eventnumber",
        expr("events_count - eventnumber + 1").alias("reversed_eventnumber"),
        "events_count",
        null_to_empty(F.hex(unix_seconds("purchased_at"))).alias("orderid"),
        *HIT_ORDER,
        seconds_between("timestamp", "next_time").alias("time_on_page"),
    )


def estimate_time_on_page_quantiles(
    hits: DataFrame, levels: Sequence[float] = DURATION_LEVELS
) -> DataFrame:
    """Estimate quantiles of time on page (seconds until the session's next hit) per page type."""
    # Hits that differ only by subpage are interchangeable here, so prune path2, the widest column.
    keys = ["sessionid"]
    order_cols = ["timestamp", "path1"]
    numbered_hits = number_events(
        hits.select(*keys, *order_cols),
        keys,
        order_cols,
        estimate_salt_factor(hits, keys),
    )
    durations = numbered_hits.withColumn(
        "seconds", seconds_between("timestamp", "next_time")
    )
    return compute_quantiles(
        durations, "seconds", levels, ["path1"], exact=False
    ).withColumnRenamed("values", "timed_hits")


def trace_sessions(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return all hits of the given sessions, numbered in time order. The columns of ``sessions`` are the join keys.

    The sessions are materialized and counted first. A small enough set is broadcast to avoid shuffling unmatched hits.
    """
    join_keys = sessions.columns
    hits = hits.select(*join_keys, *HIT_ORDER)
    saved_sessions = ScratchStore(hits.sparkSession, "sessions").save(sessions)
    if saved_sessions.size <= MAX_BROADCAST_SESSIONS:
        matched_hits = hits.join(broadcast(saved_sessions.rows), join_keys, "left_semi")
        salt_factor = estimate_salt_factor(matched_hits, join_keys)
    else:
        salt_factor = estimate_salt_factor(hits, join_keys)
        matched_hits = salted_join(
            hits, saved_sessions.rows, join_keys, salt_factor, "left_semi"
        )
    return number_events(matched_hits, join_keys, HIT_ORDER, salt_factor).select(
        *join_keys, "eventnumber", "timestamp", url().alias("url")
    )


def get_entry_exit_pages(hits: DataFrame) -> DataFrame:
    """Return the entry page, exit page and hit count of each session."""
    hit_struct = struct(*HIT_ORDER)
    session_bounds = hits.groupBy("sessionid").agg(
        F.min(hit_struct).alias("first"),
        F.max(hit_struct).alias("last"),
        count("*").alias("hits"),
    )
    return session_bounds.select(
        "sessionid",
        url("first").alias("first_url"),
        url("last").alias("last_url"),
        "hits",
    )


def get_top_exit_pages(hits: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` exit pages by session count."""
    exit_counts = (
        get_entry_exit_pages(hits).groupBy("last_url").agg(count("*").alias("sessions"))
    )
    return top_k(exit_counts, "sessions", ["last_url"], k)


def compute_session_intervals(hits: DataFrame, *split_by: str) -> DataFrame:
    """Return the first (``opened``) and last (``closed``) hit timestamps, grouped by session and ``split_by``."""
    hits_by_session = hits.groupBy("sessionid", *split_by)
    return hits_by_session.agg(
        F.min("timestamp").alias("opened"), F.max("timestamp").alias("closed")
    )


def peak_sessions(hits: DataFrame) -> DataFrame:
    """Return the peak number of concurrent sessions, when it was first reached, and the overall time range."""
    return compute_peak_overlap(
        compute_session_intervals(hits), "opened", "closed"
    ).withColumnRenamed("peak", "peak_sessions")


def compute_hourly_peak_sessions(
    hits: DataFrame, bar_range: tuple[int, int] = (10, 900)
) -> DataFrame:
    """Compute peak concurrency among the sessions that start in each hour, with a text bar chart column."""
    intervals = compute_session_intervals(hits).withColumn("hour", utc_hour("opened"))
    peaks = compute_peak_overlap(intervals, "opened", "closed", ["hour"])
    return peaks.select(
        "hour",
        col("peak").alias("peak_sessions"),
        text_bar("peak", *bar_range).alias("bar"),
    )
