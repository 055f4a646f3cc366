"""The page hits table spec and column expressions shared by all clickstream jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit
from pyspark.sql.types import ArrayType

from quayside.plans.spec import (
    BIGINT,
    DATE,
    INT,
    SMALLINT,
    STRING,
    TIMESTAMP,
    TableSpec,
    nullable_schema,
    required_schema,
)

PAGE_HITS = TableSpec(
    "page_hits",
    required_schema(
        date=DATE,
        counterid=SMALLINT,
        timestamp=TIMESTAMP,
        userid=BIGINT,
        sessionid=BIGINT,
        path1=STRING,
        path2=STRING,
        utm_medium=STRING,
        utm_source=STRING,
        ref_domain=STRING,
        external_userid=BIGINT,
        ip_hash=BIGINT,
        useragentid=BIGINT,
        device_type=STRING,
        products=ArrayType(
            nullable_schema(id=BIGINT, price=BIGINT, quantity=INT, category=BIGINT)
        ),
    ),
    partition_by="year(date) * 100 + month(date)",
    sort_by=("counterid", "userid", "sessionid", "timestamp"),
)

# Hits have no unique ID and timestamps have one-second precision, so the page path breaks ties.
HIT_ORDER = ("timestamp", "path1", "path2")


def on_page(*page_types: str) -> Column:
    """Return a predicate matching hits on any of the given page types."""
    return col("path1").isin(*page_types)


def url(struct_col: str | None = None) -> Column:
    """Build the URL from the page type and subpage, reading them from ``struct_col`` if given."""
    prefix = f"{struct_col}." if struct_col else ""
    return concat(f"{prefix}path1", lit("/"), f"{prefix}path2")


def basket_value() -> Column:
    """Sum price times quantity over a hit's products, in cents."""
    line_totals = "zip_with(products.price, products.quantity, (price, quantity) -> price * quantity)"
    return expr(f"aggregate({line_totals}, 0L, (total, line) -> total + line)")
