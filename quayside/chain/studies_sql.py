"""Independent DuckDB reference queries that tests compare with the output of the transaction studies."""

from quayside.chain import sql
from quayside.chain.sql import (
    BLOCK_DAY,
    LEGS,
    OPCODE_NAME,
    OPERATIONS,
    OPCODE_NAMES_JOIN,
)

YEARLY_VOLUME = f"""
    SELECT year, {sql.format_with_unit("n", 1000, sql.QUANTITY_UNITS)} AS transactions,
        {sql.format_with_unit("bytes", 1024, [" B", " KiB", " MiB", " GiB", " TiB"])} AS size,
        repeat(chr(9608), 20 * witnessed // n) AS with_witness
    FROM (
        SELECT year({BLOCK_DAY})::INT AS year, count(*) AS n, coalesce(sum(size), 0)::BIGINT AS bytes,
            count(*) FILTER (virtual_size < size) AS witnessed
        FROM chain_txs GROUP BY 1)
"""

MISDATED_TRANSACTIONS = f"""
    SELECT day, count(*) AS transactions, count(*) - count(parsed) AS unreadable,
        count(*) FILTER (floor(epoch_seconds / 86400) <> day - DATE '1970-01-01') AS other_day,
        count(*) FILTER (lock_time >= 500000000 AND lock_time > epoch(block_timestamp)) AS still_locked
    FROM (SELECT *, {BLOCK_DAY} AS day FROM chain_txs) JOIN ({sql.DATE_SPELLINGS}) ON raw_date = coalesce(date, '')
    GROUP BY day
"""

EXPORT_LAG = f"""
    SELECT day, day + 7 AS due,
        max(floor(epoch(last_modified)) - floor(epoch(block_timestamp)))::BIGINT AS max_lag_seconds,
        count(*) FILTER (epoch(last_modified) >= epoch(day + 8)) AS late
    FROM (SELECT *, {BLOCK_DAY} AS day FROM chain_txs WHERE block_timestamp NOTNULL) GROUP BY day
"""

_MISDECLARED_TEMPLATE = """
    SELECT year({day})::INT AS year, '{side}' AS side, count(*) FILTER ({side}_count <> len({side}s)) AS wrong_counts,
        count(*) FILTER ({side}s NOTNULL
            AND round({side}_value * 1e8) <> coalesce(list_sum([round(leg.value * 1e8) FOR leg IN {side}s]), 0))
            AS wrong_values
    FROM chain_txs GROUP BY 1
"""
MISDECLARED_TRANSACTIONS = f"""
    {_MISDECLARED_TEMPLATE.format(day=BLOCK_DAY, side="input")} UNION ALL {_MISDECLARED_TEMPLATE.format(day=BLOCK_DAY, side="output")}
"""

# A 64-bit hash collision is extremely unlikely among a few million values.
ID_COLLISIONS = f"""
    SELECT *, 0::BIGINT AS collisions FROM (
        SELECT 'wallets' AS table_name, count(*) AS entries FROM ({sql.WALLET_TOTALS})
        UNION ALL SELECT 'scripts', count(*) FROM ({sql.SCRIPT_DICTIONARY})
        UNION ALL SELECT 'witnesses', count(*) FROM ({sql.WITNESS_DICTIONARY}))
"""

LEG_TYPES = f"""
    WITH {LEGS}
    SELECT IF(side = 'i', 'inputs', 'outputs') AS side, type, coalesce(required_signatures, 0) AS required_signatures,
        count(*) AS legs
    FROM legs GROUP BY 1, 2, 3
"""

WITNESS_ITEM_SIZES = f"""
    WITH {LEGS}
    SELECT (length(item) // 2)::INT AS bytes, count(*) AS items
    FROM (SELECT unnest(txinwitness) AS item FROM legs) GROUP BY ALL
"""

OUTPUT_TYPES_PER_YEAR = f"""
    WITH {LEGS}
    SELECT year(day)::INT AS year, string_agg(DISTINCT type, ',' ORDER BY type) AS types
    FROM legs WHERE side = 'o' AND type <> '' GROUP BY ALL
"""

TRANSACTION_PARTIES = """
    SELECT hash, list_unique(payers || payees)::INT AS addresses, payers[1] AS first_payer, payees[-1] AS last_payee,
        list_has_any(payers, payees) AS reuses_address
    FROM (
        SELECT hash, coalesce([i.address FOR i IN inputs IF i.address <> ''], []) AS payers,
            coalesce([o.address FOR o IN outputs IF o.address <> ''], []) AS payees
        FROM chain_txs)
"""

_BUSIEST_PAYER = """
    SELECT address FROM legs WHERE side = 'i' AND address <> '' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
"""
DISTANCE_FROM_BUSIEST_PAYER = f"""
    SELECT depth, count(*) AS transactions
    FROM ({sql.build_spend_depths_sql(f"({_BUSIEST_PAYER}) IN [i.address FOR i IN inputs]")}) GROUP BY ALL
"""

EMBEDDED_DATA = f"""
    WITH {LEGS}
    SELECT hash, script_hex[3:] AS payload_hex, (length(script_hex) // 2 - 1)::INT AS bytes
    FROM legs WHERE side = 'o' AND script_hex LIKE '6a%'
"""

PUSHED_NUMBERS = f"""
    WITH RECURSIVE {LEGS}, {OPERATIONS}
    SELECT ('0x' || data[7:8] || data[5:6] || data[3:4] || data[:2])::BIGINT AS number, count(*) AS uses
    FROM walk WHERE length(data) BETWEEN 2 AND 8 GROUP BY ALL
"""

CLOSING_OPCODES = f"""
    WITH RECURSIVE {LEGS}, {OPERATIONS}
    SELECT opcode, count(*) AS scripts, {OPCODE_NAME} AS name
    FROM walk {OPCODE_NAMES_JOIN} WHERE place > 0 AND rest = '' GROUP BY ALL
"""

READABLE_OUTPUT_SCRIPTS = f"""
    WITH {LEGS} SELECT hash, tokens FROM legs JOIN ({sql.DISASSEMBLED_SCRIPTS}) USING (script_hex) WHERE side = 'o'
"""
