"""Independent DuckDB reference queries that tests compare with the output of the transaction jobs.

Ids come from a Spark-specific hash function, so these queries omit the id columns.
"""


def _normalize_hex(text: str) -> str:
    """Build a SQL expression that lowercases a hex string, or yields an empty string if it is invalid."""
    return f"IF(regexp_full_match({text}, '([0-9a-fA-F]{{2}})*'), lower({text}), '')"


def _normalize_digest(text: str) -> str:
    return f"IF(regexp_full_match({text}, '[0-9a-fA-F]{{64}}'), lower({text}), repeat('0', 64))"


def _ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def format_with_unit(number: str, base: int, units: list[str]) -> str:
    """Build a SQL expression that formats a number with two decimals and a unit, using integer arithmetic."""
    cases = []
    for power, unit in reversed(list(enumerate(units))):
        hundredths = f"((200 * {number} + {base**power}) // {2 * base**power})"
        formatted = f"printf('%d.%02d{unit}', {hundredths} // 100, {hundredths} % 100)"
        cases.append(
            f"WHEN {number} >= {base**power} THEN {formatted}"
            if power
            else f"ELSE {formatted}"
        )
    return f"CASE {' '.join(cases)} END"


QUANTITY_UNITS = ["", " thousand", " million", " billion", " trillion"]

BLOCK_DAY = (
    "DATE '1970-01-01' + floor(coalesce(epoch(block_timestamp), 0) / 86400)::INT"
)

LEGS = f"""
    legs AS (
        SELECT * REPLACE (coalesce(address, '') AS address, coalesce(value, 0) AS value, coalesce(type, '') AS type,
            {_normalize_hex("script_hex")} AS script_hex,
            [{_normalize_hex("item")} FOR item IN coalesce(txinwitness, [])] AS txinwitness),
            round(coalesce(value, 0) * 1e8)::BIGINT AS units
        FROM (
            SELECT hash, {BLOCK_DAY} AS day, 'i' AS side, generate_subscripts(inputs, 1)::INT AS place,
                unnest(inputs, max_depth := 2) FROM chain_txs
            UNION ALL BY NAME
            SELECT hash, {BLOCK_DAY} AS day, 'o' AS side, generate_subscripts(outputs, 1)::INT AS place,
                unnest(outputs, max_depth := 2) FROM chain_txs))
"""

# Each recursive step parses the next operation from the remaining script bytes.
OPERATIONS = """
    walk(script_hex, place, opcode, data, rest) AS (
        SELECT DISTINCT script_hex, 0, NULL::INT, NULL::VARCHAR, script_hex FROM legs
        UNION ALL
        SELECT script_hex, place + 1, op, substr(rest, 3 + 2 * width, 2 * size), substr(rest, 3 + 2 * (width + size))
        FROM (
            SELECT *, ('0x' || rest[:2])::INT AS op,
                CASE op WHEN 76 THEN 1 WHEN 77 THEN 2 WHEN 78 THEN 4 ELSE 0 END AS width,
                substr(rest, 3, 2 * width) AS digits,
                ('0x0' || digits[7:8] || digits[5:6] || digits[3:4] || digits[:2])::BIGINT AS declared,
                least(length(rest), IF(op <= 75, op, declared)) AS size
            FROM walk WHERE rest <> ''))
"""
OPCODE_NAME = "IF(opcode BETWEEN 1 AND 75, '', coalesce(code, 'OP_UNKNOWN_' || opcode))"
OPCODE_NAMES_JOIN = "LEFT JOIN opcodes ON hex = printf('%02x', opcode)"

NORMALIZED_TRANSACTIONS = f"""
    SELECT {_normalize_digest("hash")} AS hash, {_normalize_digest("block_hash")} AS block_hash,
        coalesce(COLUMNS(['block_number', 'index']), 0),
        coalesce(block_timestamp, to_timestamp(0)) AS block_timestamp, {BLOCK_DAY} AS date,
        coalesce(lock_time, 0) AS lock_time, coalesce(version, 0) AS version,
        coalesce(is_coinbase, false) AS is_coinbase,
        coalesce(COLUMNS(['size', 'virtual_size']), 0), coalesce(input_value, 0) AS input_value,
        coalesce(COLUMNS(['output_value', 'fee']), 0), coalesce(last_modified, to_timestamp(0)) AS last_modified,
        coalesce(len(inputs), 0)::INT AS input_count, coalesce(len(outputs), 0)::INT AS output_count,
        len([1 FOR a IN list_concat([i.address FOR i IN inputs], [o.address FOR o IN outputs], [])
            IF coalesce(a, '') = ''])::INT
            AS zero_addresses,
        coalesce(list_sum([len(i.txinwitness) FOR i IN inputs]), 0)::INT AS witness_ids
    FROM chain_txs
"""

WALLET_TOTALS = f"""
    WITH {LEGS}
    SELECT address, sum(IF(side = 'i', units, 0)) / 1e8 AS input_value, count(*) FILTER (side = 'i') AS input_count,
        sum(IF(side = 'o', units, 0)) / 1e8 AS output_value, count(*) FILTER (side = 'o') AS output_count
    FROM legs GROUP BY address
"""

SCRIPT_DICTIONARY = f"""
    WITH {LEGS} SELECT DISTINCT script_hex AS bin_hex, (length(script_hex) // 2)::INT AS bytes FROM legs
"""

WITNESS_DICTIONARY = f"""
    WITH {LEGS}
    SELECT DISTINCT bin_hex, (length(bin_hex) // 2)::INT AS bytes FROM (SELECT unnest(txinwitness) AS bin_hex FROM legs)
"""

RESOLVED_LEGS = f"""
    WITH {LEGS}
    SELECT {_normalize_digest("hash")} AS hash, side, place, address, type, value, script_hex,
        len(txinwitness)::INT AS witness_items, coalesce(array_to_string(txinwitness, ','), '') AS witness
    FROM legs
"""

TABLE_SIZES = f"""
    WITH {LEGS},
    counts AS (
        SELECT 'transactions' AS table_name, count(*) AS row_count FROM chain_txs
        UNION ALL SELECT 'wallets', count(DISTINCT address) FROM legs
        UNION ALL SELECT 'scripts', count(DISTINCT script_hex) FROM legs)
    SELECT table_name, row_count, {format_with_unit("row_count", 1000, QUANTITY_UNITS)} AS readable FROM counts
"""

TOP_BALANCES = f"""
    WITH {LEGS},
    totals AS (
        SELECT address, sum(IF(side = 'i', units, 0))::BIGINT AS input_units,
            sum(IF(side = 'o', units, 0))::BIGINT AS output_units, input_units - output_units AS d, -d AS balance
        FROM legs GROUP BY address)
    SELECT 'd' AS ranking, (row_number() OVER (ORDER BY d DESC, address))::INT AS place, *
    FROM totals QUALIFY place <= 100
    UNION ALL
    SELECT 'balance', (row_number() OVER (ORDER BY d, address))::INT AS place, * FROM totals QUALIFY place <= 100
"""

DISASSEMBLED_SCRIPTS = f"""
    WITH RECURSIVE {LEGS}, {OPERATIONS}
    SELECT script_hex, count(opcode)::INT AS op_count,
        coalesce(string_agg({OPCODE_NAME} || data, ' ' ORDER BY place), '') AS tokens
    FROM walk {OPCODE_NAMES_JOIN} GROUP BY script_hex
"""

OPCODE_USAGE = f"""
    WITH RECURSIVE {LEGS}, {OPERATIONS}
    SELECT opcode, {OPCODE_NAME} AS name, count(*) AS uses, count(DISTINCT script_hex) AS scripts,
        sum(length(data) // 2)::BIGINT AS data_bytes
    FROM walk {OPCODE_NAMES_JOIN} WHERE place > 0 GROUP BY ALL
"""

SCRIPT_TEMPLATES = f"""
    WITH RECURSIVE {LEGS}, {OPERATIONS},
    templates AS (
        SELECT script_hex, coalesce(string_agg(printf('%02x', opcode), '' ORDER BY place), '') AS template
        FROM walk GROUP BY script_hex)
    SELECT year(day)::INT AS year, template, count(*) AS outputs, count(DISTINCT script_hex) AS scripts,
        sum(units) / 1e8 AS total_value
    FROM legs JOIN templates USING (script_hex) WHERE side = 'o' GROUP BY ALL
"""

LATEST_TRANSACTIONS = f"""
    SELECT {_ascii_lower("hash")} AS hash, last_modified, block_number, index, fee, count(*) OVER copies AS copies
    FROM chain_txs WHERE hash <> '' WINDOW copies AS (PARTITION BY {_ascii_lower("hash")})
    QUALIFY row_number() OVER (copies ORDER BY last_modified DESC, block_number DESC, index DESC, fee DESC) = 1
"""

UNSPENT_OUTPUTS = f"""
    WITH {LEGS}
    SELECT DISTINCT {_ascii_lower("o.hash")} AS hash, index AS output_index, address, value
    FROM legs o
    WHERE side = 'o' AND o.hash NOTNULL AND index NOTNULL AND NOT EXISTS (
        FROM legs i
        WHERE {_ascii_lower("i.spent_transaction_hash")} = {_ascii_lower("o.hash")} AND i.spent_output_index = o.index)
"""


def build_spend_depths_sql(is_origin: str) -> str:
    """Build a breadth-first search query that starts from the transactions matching ``is_origin``."""
    return f"""
        WITH RECURSIVE {LEGS},
        links AS (
            SELECT DISTINCT {_ascii_lower("hash")} AS child, {_ascii_lower("spent_transaction_hash")} AS parent
            FROM legs WHERE hash <> ''),
        reached(hash, depth) USING KEY (hash) AS (
            SELECT DISTINCT {_ascii_lower("hash")}, 0 FROM chain_txs WHERE {is_origin} AND hash <> ''
            UNION ALL
            SELECT DISTINCT child, depth + 1 FROM reached JOIN links ON parent = hash
            WHERE child NOT IN (SELECT hash FROM recurring.reached))
        SELECT hash, depth
        FROM (SELECT DISTINCT {_ascii_lower("hash")} AS hash FROM chain_txs WHERE hash <> '')
        LEFT JOIN reached USING (hash)
    """


SPEND_DEPTHS = build_spend_depths_sql("is_coinbase")

ADDRESS_CLUSTERS = """
    WITH RECURSIVE spenders AS MATERIALIZED (
        SELECT DISTINCT * FROM (
            SELECT tx, unnest(inputs).address AS address FROM (SELECT row_number() OVER () AS tx, * FROM chain_txs))
        WHERE address <> ''),
    labels(address, cluster) USING KEY (address) AS (
        SELECT DISTINCT address, address FROM spenders
        UNION ALL
        SELECT address, min(offered)
        FROM (SELECT tx, min(cluster) AS offered FROM labels JOIN spenders USING (address) GROUP BY tx)
        JOIN spenders USING (tx) JOIN recurring.labels held USING (address)
        WHERE offered < held.cluster GROUP BY address)
    SELECT *, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM labels
"""

DATE_SPELLINGS = r"""
    WITH texts AS (
        SELECT coalesce(date, '') AS raw_date, trim(raw_date, ' ') AS t, count(*) AS transactions
        FROM chain_txs GROUP BY 1)
    SELECT raw_date, CASE
            WHEN regexp_full_match(t, '\d{10}') THEN to_timestamp(TRY_CAST(t AS BIGINT))
            WHEN regexp_full_match(t, '\d{8}|\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d')
                THEN to_timestamp(epoch(try_strptime(regexp_replace(t, '\D', '', 'g'), '%Y%m%d')))
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
                THEN try_strptime(t[:10] || t[12:19] || IF(length(t) = 25, t[20:], '+00:00'), '%Y-%m-%d%H:%M:%S%z')
        END AS parsed, epoch(parsed)::BIGINT AS epoch_seconds, transactions
    FROM texts
"""

WALLET_BALANCE_HISTORY = f"""
    WITH {LEGS}
    SELECT *, (sum(received_units - spent_units) OVER (PARTITION BY address ORDER BY day))::BIGINT AS balance
    FROM (
        SELECT address, day, count(*) AS legs, sum(IF(side = 'o', units, 0))::BIGINT AS received_units,
            sum(IF(side = 'i', units, 0))::BIGINT AS spent_units
        FROM legs GROUP BY ALL)
"""

OUTPUTS_PER_PAIR = f"""
    WITH {LEGS}
    SELECT address, script_hex, outputs, {OPCODE_NAME} AS first_op
    FROM (
        SELECT address, script_hex, count(*) AS outputs, try_cast('0x' || nullif(script_hex[:2], '') AS INT) AS opcode
        FROM legs WHERE side = 'o' GROUP BY ALL)
    {OPCODE_NAMES_JOIN}
"""
