"""Additional transaction reports on export data quality and script contents.

Like the standard jobs, they take a folder containing the raw tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    arrays_overlap,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    flatten,
    inline,
    length,
    lit,
    size,
    startswith,
    substr,
    try_element_at,
    unix_seconds,
    when,
    year,
)

from quayside.chain import scripts
from quayside.chain.ingest import FEEDS
from quayside.chain.legs import SIDES, block_day, explode_legs
from quayside.chain.queries import read_opcode_names, read_transactions
from quayside.chain.schema import SCRIPTS, UNITS_PER_COIN, WALLETS, WITNESSES
from quayside.chain.spending import compute_spend_depths
from quayside.functions.binary import from_hex, decode_little_endian, to_hex
from quayside.functions.dates import parse_timestamp, seconds_between, utc_day
from quayside.functions.text import format_quantity, readable_size, text_bar
from quayside.plans.combine import union_all
from quayside.plans.conform import coalesce_with_default
from quayside.plans.spec import BIGINT, STRING

_OP_RETURN = b"\x6a"

# Lock times below this threshold are block numbers; all others are Unix timestamps in seconds.
_LOCKTIME_THRESHOLD = 500_000_000


def yearly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Report human-readable transaction counts and sizes per year, with a bar for the percentage with witness data."""
    by_year = read_transactions(spark, folder).groupBy(year(block_day()).alias("year"))
    totals_df = by_year.agg(
        count("*").alias("rows"),
        expr("coalesce(sum(size), 0) AS bytes"),
        expr("100 * count_if(virtual_size < size) DIV count(*) AS witness_pct"),
    )
    return totals_df.select(
        "year",
        format_quantity("rows").alias("transactions"),
        readable_size("bytes").alias("size"),
        text_bar("witness_pct", 0, 100, width=20).alias("with_witness"),
    )


def misdated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transactions with unparseable dates, mismatched dates or unexpired time locks per block day."""
    parsed_day = utc_day(parse_timestamp("date"))
    is_locked = (col("lock_time") >= _LOCKTIME_THRESHOLD) & (
        col("lock_time") > unix_seconds("block_timestamp")
    )
    # Date strings have low cardinality, so pre-aggregate before parsing them.
    by_date = read_transactions(spark, folder).groupBy(block_day().alias("day"), "date")
    counts_df = by_date.agg(
        count("*").alias("rows"), count_if(is_locked).alias("locked")
    )
    return counts_df.groupBy("day").agg(
        F.sum("rows").alias("transactions"),
        F.sum(when(parsed_day.isNull(), col("rows")).otherwise(0)).alias("unreadable"),
        F.sum(when(parsed_day != col("day"), col("rows")).otherwise(0)).alias(
            "other_day"
        ),
        F.sum("locked").alias("still_locked"),
    )


def export_lag(spark: SparkSession, folder: str, grace_days: int = 7) -> DataFrame:
    """Report the export ``due`` date, maximum lag and number of late-arriving rows per block day."""
    dated_df = (
        read_transactions(spark, folder)
        .filter("block_timestamp IS NOT NULL")
        .withColumn("day", block_day())
    )
    return dated_df.groupBy("day", date_add("day", grace_days).alias("due")).agg(
        F.max(seconds_between("block_timestamp", "last_modified")).alias(
            "max_lag_seconds"
        ),
        count_if(date_sub(utc_day("last_modified"), grace_days) > col("day")).alias(
            "late"
        ),
    )


def misdeclared_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transactions whose declared count or value does not match their legs, per year and side."""

    def build_checks_sql(side: str) -> str:
        total_units_sql = f"aggregate({side}s.value, 0D, (sum, value) -> sum + rint(coalesce(value, 0) * {UNITS_PER_COIN}))"
        return f"""struct(
            '{side}' AS side,
            {side}_count != array_size({side}s.value) AS count_differs,
            rint({side}_value * {UNITS_PER_COIN}) != {total_units_sql} AS value_differs)"""

    checks = inline(
        expr(f"array({build_checks_sql('input')}, {build_checks_sql('output')})")
    )
    checks_df = read_transactions(spark, folder).select(
        year(block_day()).alias("year"), checks
    )
    return checks_df.groupBy("year", "side").agg(
        count_if("count_differs").alias("wrong_counts"),
        count_if("value_differs").alias("wrong_values"),
    )


def id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct ``entries`` and hash collisions in each id table."""
    raw_df = read_transactions(spark, folder)
    count_exprs = ("count(*) AS entries", "count(*) - count(DISTINCT id) AS collisions")
    return union_all(
        FEEDS[spec.name]
        .rows(raw_df)
        .selectExpr(f"'{spec.name}' AS table_name", *count_exprs)
        for spec in (WALLETS, SCRIPTS, WITNESSES)
    )


def leg_types(spark: SparkSession, folder: str) -> DataFrame:
    """Count legs by side, script type and number of required signatures, filling nulls with defaults."""
    raw_df = read_transactions(spark, folder)
    field_types = {"type": STRING, "required_signatures": BIGINT}
    legs_df = union_all(
        explode_legs(raw_df, side, *field_types, keep=[lit(side).alias("side")])
        for side in SIDES
    )
    filled_cols = (
        coalesce_with_default(col(name), dtype).alias(name)
        for name, dtype in field_types.items()
    )
    return legs_df.groupBy("side", *filled_cols).agg(count("*").alias("legs"))


def witness_item_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count witness items by length in bytes."""
    items = explode(flatten(array_compact("inputs.txinwitness"))).alias("item")
    by_size = (
        read_transactions(spark, folder)
        .select(items)
        .groupBy(length(from_hex("item")).alias("bytes"))
    )
    return by_size.agg(count("*").alias("items"))


def output_types_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """List each year's distinct output script types as a sorted, comma-separated string."""
    outputs_df = explode_legs(
        read_transactions(spark, folder),
        "outputs",
        "type",
        keep=[year(block_day()).alias("year")],
    )
    types = array_join(array_sort(collect_list("type")), ",")
    return (
        outputs_df.filter("type != ''")
        .distinct()
        .groupBy("year")
        .agg(types.alias("types"))
    )


def transaction_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Report each transaction's distinct address count, first payer, last payee and whether change goes to a payer."""
    payers, payees = (
        expr(f"filter(coalesce({side}.address, array()), a -> a != '')")
        for side in SIDES
    )
    return read_transactions(spark, folder).select(
        "hash",
        size(array_distinct(concat(payers, payees))).alias("addresses"),
        try_element_at(payers, lit(1)).alias("first_payer"),
        try_element_at(payees, lit(-1)).alias("last_payee"),
        arrays_overlap(payers, payees).alias("reuses_address"),
    )


def distance_from_busiest_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Count transactions by spend depth, measured from payments made by the most frequent input address."""
    raw_df = read_transactions(spark, folder)
    payer_counts_df = (
        explode_legs(raw_df, "inputs", "address")
        .filter("address != ''")
        .groupBy("address")
        .count()
    )
    top_payers = [
        row.address for row in payer_counts_df.orderBy(desc("count"), "address").take(1)
    ]
    depths_df = compute_spend_depths(
        raw_df, arrays_overlap("inputs.address", lit(top_payers).cast("array<string>"))
    )
    return depths_df.groupBy("depth").agg(count("*").alias("transactions"))


def embedded_data(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the payload that follows OP_RETURN in unspendable outputs."""
    outputs_df = explode_legs(
        read_transactions(spark, folder), "outputs", "script_hex", keep=["hash"]
    )
    op_return_df = outputs_df.select(
        "hash", from_hex("script_hex").alias("bin")
    ).filter(startswith("bin", lit(_OP_RETURN)))
    payload = substr("bin", lit(2))
    return op_return_df.select(
        "hash", to_hex(payload).alias("payload_hex"), length(payload).alias("bytes")
    )


def pushed_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the one- to four-byte data pushes in distinct scripts by their unsigned integer value."""
    pushes_df = _read_operations(spark, folder).filter(length("data").between(1, 4))
    return pushes_df.groupBy(decode_little_endian("data", 4).alias("number")).agg(
        count("*").alias("uses")
    )


def closing_opcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct scripts by their last opcode, which indicates the type of check they perform."""
    last_opcode = try_element_at(scripts.parse_operations("bin"), lit(-1))[
        "opcode"
    ].alias("opcode")
    scripts_df = (
        FEEDS[SCRIPTS.name].rows(read_transactions(spark, folder)).filter("id != 0")
    )
    counts_df = (
        scripts_df.select(last_opcode)
        .groupBy("opcode")
        .agg(count("*").alias("scripts"))
    )
    return counts_df.withColumn(
        "name", scripts.lookup_opcode_name("opcode", read_opcode_names(spark, folder))
    )


def readable_output_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Disassemble each transaction's array of output scripts into tokens using the SQL table function."""
    scripts.register_disassembler(spark, read_opcode_names(spark, folder))
    script_arrays_df = read_transactions(spark, folder).selectExpr(
        "hash", "outputs.script_hex AS listed"
    )
    return spark.sql(
        "SELECT hash, array_join(tokens, ' ') AS tokens FROM {lists}, LATERAL disassemble(listed)",
        lists=script_arrays_df,
    )


def _read_operations(spark: SparkSession, folder: str) -> DataFrame:
    return (
        FEEDS[SCRIPTS.name]
        .rows(read_transactions(spark, folder))
        .select(inline(scripts.parse_operations("bin")))
    )
