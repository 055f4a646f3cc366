"""The partitioned hits table, plus session and user tables updated incrementally from a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    struct,
)
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import StreamingQuery

from quayside.clickstream.schema import HIT_ORDER, PAGE_HITS, on_page, url
from quayside.plans.conform import conform_to_schema
from quayside.plans.layout import PARTITION
from quayside.plans.spec import (
    BIGINT,
    UNION,
    TableSpec,
    nullable_schema,
    required_schema,
)
from quayside.sources.batch_store import BatchStore
from quayside.sources.parquet_files import scan_pattern
from quayside.sources.tables import read_table, write_table
from quayside.streaming.fan_out import fan_out

_HIT_SCHEMA = nullable_schema(
    **{name: PAGE_HITS.schema[name].dataType for name in HIT_ORDER}
)

SESSIONS = TableSpec(
    "sessions",
    required_schema(
        sessionid=BIGINT,
        first=_HIT_SCHEMA,
        last=_HIT_SCHEMA,
        hits=BIGINT,
        purchases=BIGINT,
    ),
    sort_by=("sessionid",),
    merge_by=("sessionid",),
    merge_with={"first": "min", "last": "max", "hits": "sum", "purchases": "sum"},
)

USERS = TableSpec(
    "users",
    required_schema(
        userid=BIGINT,
        hits=BIGINT,
        categories=ArrayType(BIGINT),
        logins=ArrayType(BIGINT),
    ),
    sort_by=("userid",),
    merge_by=("userid",),
    merge_with={"hits": "sum", "categories": UNION, "logins": UNION},
)


def load_hits(spark: SparkSession, pattern: str, target: str) -> DataFrame:
    """Load matching Parquet files into a table partitioned by month and sorted by user, session and time; return it."""
    write_table(
        conform_to_schema(
            scan_pattern(spark, pattern, PAGE_HITS.schema), PAGE_HITS.schema
        ),
        target,
        PAGE_HITS,
    )
    return read_table(spark, target, PAGE_HITS)


def summarize_monthly_partitions(stored_hits: DataFrame) -> DataFrame:
    """Return hit, session and product line counts and the time range for each monthly partition."""
    return stored_hits.groupBy(col(PARTITION).cast("int").alias("month")).agg(
        count("*").alias("hits"),
        count_distinct("sessionid").alias("sessions"),
        F.sum(size("products.quantity")).alias("product_lines"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def summarize_daily_hits(hits: DataFrame) -> DataFrame:
    """Return hit, purchase and product line counts and the time range per shop and day."""
    return hits.groupBy("counterid", "date").agg(
        count("*").alias("hits"),
        count_if(on_page("purchase")).alias("purchases"),
        F.sum(size("products.quantity")).alias("product_lines"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


class UserTable:
    """Per-user hit counts and distinct product categories and logins, stored under ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self.store = BatchStore(spark, target, [USERS])

    def follow(
        self, hits: DataFrame, checkpoint: str, poll_seconds: int | None = None
    ) -> StreamingQuery:
        """Start merging a stream of hits into the table. Restarting from the same checkpoint does not double count."""
        return fan_out(
            hits,
            self.store,
            {USERS.name: _to_partial_user_rows},
            checkpoint,
            poll_seconds,
        )

    def read(self) -> DataFrame:
        """Return each user's ``hits``, with all category and login IDs as ascending, comma-separated lists."""
        return self.store.read(USERS.name).selectExpr(
            "userid",
            "hits",
            "array_join(CAST(categories AS array<string>), ',') AS categories",
            "size(categories) AS category_count",
            "array_join(CAST(logins AS array<string>), ',') AS logins",
        )

    def compact(self) -> None:
        """Merge the stored partial aggregates into one row per user."""
        self.store.compact(USERS.name)


class SessionTable:
    """Per-session aggregates, stored under ``target``.

    Each micro-batch appends one partial aggregate per session, and these are merged on read. Hits can therefore
    arrive out of order and arbitrarily late, and the cost of a batch is independent of the table size.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.store = BatchStore(spark, target, [SESSIONS])

    def follow(
        self, hits: DataFrame, checkpoint: str, poll_seconds: int | None = None
    ) -> StreamingQuery:
        """Start merging a stream of hits into the table. Restarting from the same checkpoint does not double count."""
        projected_hits = hits.select("sessionid", *HIT_ORDER)
        return fan_out(
            projected_hits,
            self.store,
            {SESSIONS.name: _to_partial_session_rows},
            checkpoint,
            poll_seconds,
        )

    def read(self) -> DataFrame:
        """Return each session's time range, hit and purchase counts, and first and last URL."""
        return self.store.read(SESSIONS.name).select(
            "sessionid",
            col("first.timestamp").alias("first_time"),
            col("last.timestamp").alias("last_time"),
            "hits",
            "purchases",
            url("first").alias("first_url"),
            url("last").alias("last_url"),
        )

    def compact(self) -> None:
        """Merge the stored partial aggregates to keep reads cheap."""
        self.store.compact(SESSIONS.name)


def _to_partial_user_rows(hits: DataFrame) -> DataFrame:
    logins_expr = "array(nullif(external_userid, 0)) AS logins"
    return hits.selectExpr(
        "userid", "1 AS hits", "products.category AS categories", logins_expr
    )


def _to_partial_session_rows(hits: DataFrame) -> DataFrame:
    hit = struct(*HIT_ORDER)
    purchases = on_page("purchase").cast("long").alias("purchases")
    return hits.select(
        "sessionid",
        hit.alias("first"),
        hit.alias("last"),
        lit(1).alias("hits"),
        purchases,
    )
