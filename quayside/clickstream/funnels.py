"""Purchase conversion analysis: checkout times, browsing patterns and funnels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, unix_seconds, when

from quayside.clickstream.schema import basket_value, on_page
from quayside.clickstream.sessions import DURATION_LEVELS
from quayside.functions.dates import seconds_between
from quayside.operators.funnel import window_funnel
from quayside.operators.quantiles import compute_quantiles
from quayside.operators.sequences import (
    PatternStep,
    count_sequence_matches,
    find_sequence_matches,
)
from quayside.operators.totals import AggregateSpec, AggregateSpecs

PURCHASE_STEPS = ("product", "basket", "checkout", "purchase")
FUNNEL_WINDOW_SECONDS = 300

# A session id can span multiple users, so pattern matching groups by both user and session.
USER_SESSION_KEYS = ("userid", "sessionid")


def get_checkout_times(
    hits_df: DataFrame, keys: Sequence[str] = ("sessionid",)
) -> DataFrame:
    """Return the first checkout and first purchase timestamps of each session that has either."""
    return (
        hits_df.filter(on_page("checkout", "purchase"))
        .groupBy(*keys)
        .agg(
            F.min(when(on_page("checkout"), col("timestamp"))).alias(
                "checkout_begin_time"
            ),
            F.min(when(on_page("purchase"), col("timestamp"))).alias("purchase_time"),
        )
    )


def compute_checkout_duration_quantiles(
    hits_df: DataFrame, levels: Sequence[float] = DURATION_LEVELS
) -> DataFrame:
    """Compute exact quantiles of the seconds from a session's first checkout to first purchase, including negatives."""
    durations_df = get_checkout_times(hits_df).select(
        seconds_between("checkout_begin_time", "purchase_time").alias("seconds")
    )
    return compute_quantiles(durations_df, "seconds", levels).withColumnRenamed(
        "values", "sessions"
    )


def find_purchases_before_checkout(hits_df: DataFrame) -> DataFrame:
    """Find sessions whose first purchase precedes their first checkout, which suggests broken tracking."""
    return (
        get_checkout_times(hits_df, USER_SESSION_KEYS)
        .filter("purchase_time < checkout_begin_time")
        .select(*USER_SESSION_KEYS)
    )


def find_repeat_checkout_sessions(
    hits_df: DataFrame, fewer_hits_than: int | None = None
) -> DataFrame:
    """Find sessions that go from product to checkout twice and then purchase, optionally filtered by hit count."""
    pages = ("product", "checkout", "purchase")
    conditions = [on_page(page) for page in pages]
    pattern = [
        PatternStep(pages.index(page))
        for page in ("product", "checkout", "product", "checkout", "purchase")
    ]
    if fewer_hits_than is None:
        return find_sequence_matches(
            hits_df.filter(on_page(*pages)),
            USER_SESSION_KEYS,
            "timestamp",
            conditions,
            pattern,
        )
    matches_df = find_sequence_matches(
        hits_df,
        USER_SESSION_KEYS,
        "timestamp",
        conditions,
        pattern,
        {"hits": AggregateSpec(F.sum, lit(1))},
    )
    return matches_df.filter(col("hits") < fewer_hits_than).drop("hits")


def count_browse_transitions(hits_df: DataFrame) -> DataFrame:
    """Count each user's category-to-product page transitions as ``moves`` and flag whether they are a ``buyer``."""
    conditions = [on_page("category"), on_page("product")]
    aggregates = {"buyer": AggregateSpec(F.max, on_page("purchase"))}
    counts_df = count_sequence_matches(
        hits_df,
        ["userid"],
        "timestamp",
        conditions,
        [PatternStep(0), PatternStep(1, directly=True)],
        aggregates,
    )
    return counts_df.withColumnRenamed("matches", "moves")


def compute_browse_quantiles(
    hits_df: DataFrame, levels: Sequence[float] = (0.25, 0.5, 0.75)
) -> DataFrame:
    """Compute exact quantiles of ``count_browse_transitions`` for buyers and non-buyers."""
    return compute_quantiles(
        count_browse_transitions(hits_df), "moves", levels, ["buyer"]
    ).withColumnRenamed("values", "users")


def compute_funnel_depths(
    hits_df: DataFrame,
    keys: Sequence[str],
    seconds: int = FUNNEL_WINDOW_SECONDS,
    aggregates: AggregateSpecs | None = None,
) -> DataFrame:
    """Compute the funnel ``depth`` (product, basket, checkout, purchase) each key reaches within the time window."""
    return window_funnel(
        hits_df,
        keys,
        "timestamp",
        [on_page(page) for page in PURCHASE_STEPS],
        seconds,
        aggregates,
    )


def purchase_funnel(
    hits_df: DataFrame, seconds: int = FUNNEL_WINDOW_SECONDS
) -> DataFrame:
    """Count all users and the users who reach each funnel step or beyond."""
    depths_df = compute_funnel_depths(hits_df, ["userid"], seconds)
    return depths_df.agg(
        count("*").alias("users_overall"), *_build_step_counts("users_step", first=0)
    )


def find_bot_sessions(hits_df: DataFrame, seconds: int = 10) -> DataFrame:
    """Find sessions that complete the whole funnel faster than a human could."""
    depths_df = compute_funnel_depths(
        hits_df.filter(on_page(*PURCHASE_STEPS)), USER_SESSION_KEYS, seconds
    )
    return depths_df.filter(col("depth") == len(PURCHASE_STEPS)).select(
        *USER_SESSION_KEYS
    )


def compute_campaign_funnel(
    hits_df: DataFrame, seconds: int = FUNNEL_WINDOW_SECONDS
) -> DataFrame:
    """Aggregate sessions, funnel counts and revenue in cents by the campaign of each session's first hit."""
    aggregates = {
        "landing": AggregateSpec(
            F.max, struct(-unix_seconds("timestamp"), "utm_medium", "utm_source")
        ),
        "revenue": AggregateSpec(
            F.sum, when(on_page("purchase"), basket_value()).otherwise(0)
        ),
    }
    sessions_df = compute_funnel_depths(hits_df, ["sessionid"], seconds, aggregates)
    return sessions_df.groupBy("landing.utm_medium", "landing.utm_source").agg(
        count("*").alias("sessions"),
        *_build_step_counts("step", first=1),
        F.sum("revenue").alias("revenue"),
    )


def _build_step_counts(prefix: str, first: int) -> list[Column]:
    steps = range(first, len(PURCHASE_STEPS) + 1)
    return [count_if(col("depth") >= step).alias(f"{prefix}{step}") for step in steps]
