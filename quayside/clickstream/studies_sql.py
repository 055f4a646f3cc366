"""Independent DuckDB reference queries that tests compare with the clickstream studies' output.

Queries named ``EXACT_...`` return exact values for the metrics that a study approximates.
"""

from quayside.clickstream import sql

_ORDERS = """
    SELECT userid, timestamp, coalesce(list_sum([p.price * p.quantity FOR p IN products]), 0)::BIGINT AS cents
    FROM page_hits WHERE path1 = 'purchase'
"""


def _build_peak_sessions_sql(key: str) -> str:
    return f"""
        WITH spans AS (
            SELECT {key}, min(timestamp) AS opened, max(timestamp) AS closed FROM page_hits GROUP BY {key}, sessionid)
        SELECT DISTINCT ON (s.{key}) s.{key}, count(o.opened) AS peak_sessions,
            IF(peak_sessions > 0, s.opened, NULL) AS peak_time
        FROM (SELECT DISTINCT {key}, opened FROM spans) s
        LEFT JOIN spans o ON o.{key} = s.{key} AND o.opened <= s.opened AND s.opened < o.closed
        GROUP BY s.{key}, s.opened ORDER BY s.{key}, peak_sessions DESC, s.opened
    """


STORED_MONTHS = "SELECT DISTINCT strftime(date, '%Y%m')::INT AS partition_key FROM page_hits ORDER BY 1"

NEW_YEAR_TRAFFIC = """
    SELECT date, count(*) AS hits FROM page_hits WHERE date BETWEEN '2017-01-01' AND '2017-01-07' GROUP BY ALL
"""

HOURLY_TRAFFIC = """
    SELECT strftime(utc, '%Y%m')::INT AS month, utc::DATE AS date, date_trunc('hour', utc) AT TIME ZONE 'UTC' AS hour,
        count(*) AS hits
    FROM (SELECT timestamp AT TIME ZONE 'UTC' AS utc FROM page_hits) GROUP BY ALL
"""

EXACT_DAILY_VISITORS = """
    SELECT date, count(DISTINCT userid) AS users, count(DISTINCT sessionid) AS sessions FROM page_hits GROUP BY ALL
"""

EXACT_PRODUCTS_SHOWN = """
    SELECT path1, count(*) AS hits, list_unique(flatten(list([p.id FOR p IN products])))::BIGINT AS products
    FROM page_hits GROUP BY ALL
"""

DEVICE_CONVERSION = """
    SELECT device_type, count(*) AS hits, count(*) FILTER (path1 = 'purchase') AS purchases,
        count(DISTINCT (sessionid, timestamp)) FILTER (path1 = 'purchase') AS orders,
        min(timestamp) FILTER (path1 = 'purchase') AS first_purchase,
        coalesce(min(utm_source) FILTER (utm_source <> ''), '') AS sample_source
    FROM page_hits GROUP BY ALL
"""

FIRST_AND_LAST_REFERRER = """
    SELECT userid, first(ref_domain ORDER BY timestamp, ref_domain) AS first_referrer,
        last(ref_domain ORDER BY timestamp, ref_domain) AS last_referrer
    FROM page_hits WHERE ref_domain <> '' GROUP BY ALL
"""

VISIT_CALENDARS = """
    SELECT userid, strftime(date, '%Y%m')::INT AS month, string_agg(day(date) || ':' || n, ' ' ORDER BY date) AS visits
    FROM (SELECT userid, date, count(*) AS n FROM page_hits GROUP BY ALL) GROUP BY ALL
"""

SEARCH_WORDS = r"""
    SELECT word, count(*) AS searches
    FROM (SELECT unnest(string_split_regex(path2, '[^\pL\pM\pN]')) AS word FROM page_hits WHERE path1 = 'search')
    WHERE word <> '' GROUP BY ALL
"""

SEARCHES_THAT_SOLD = """
    SELECT sessionid
    FROM (SELECT *, list_position(['search', 'category', 'product', 'purchase'], path1) AS step FROM page_hits)
    GROUP BY sessionid HAVING string_agg(step, '' ORDER BY timestamp, step) LIKE '%13%4%'
"""

BROWSE_MOVES = sql.BROWSE_MOVES

SESSION_FUNNEL_DEPTHS = (
    f"WITH {sql.build_funnel_depths_cte('sessionid', 1800)} FROM depths"
)

LONGEST_SESSIONS = (
    f"FROM ({sql.SESSION_ENTRY_EXIT}) ORDER BY hits DESC, sessionid LIMIT 10"
)

PAGES_OF_BUYING_SESSIONS = """
    SELECT path1, count(*) AS hits, count(DISTINCT (userid, sessionid)) AS sessions
    FROM (FROM page_hits QUALIFY bool_or(path1 = 'purchase') OVER (PARTITION BY userid, sessionid)) GROUP BY ALL
"""

PEAK_SESSIONS_BY_DEVICE = f"SELECT device_type, peak_sessions FROM ({_build_peak_sessions_sql('device_type')})"

DAILY_PEAK_TIMES = _build_peak_sessions_sql("date")

RETURN_GAPS = """
    SELECT *, (epoch(lead(opened) OVER (PARTITION BY userid ORDER BY opened, sessionid)) - epoch(opened))::BIGINT
        AS seconds
    FROM (SELECT userid, sessionid, min(timestamp) AS opened FROM page_hits GROUP BY ALL)
"""

WEEKLY_RETENTION = """
    SELECT array_to_string([(week IN seen)::INT FOR week IN range(4)], '') AS retention, count(*) AS users
    FROM (
        SELECT list(DISTINCT (date - DATE '2017-01-01') // 7) AS seen
        FROM page_hits WHERE date >= '2017-01-01' GROUP BY userid)
    WHERE 0 IN seen GROUP BY ALL
"""

RETENTION_BY_DEVICE = """
    SELECT device_type, day_offset, count(*) FILTER (0 IN seen AND day_offset IN seen) AS users
    FROM (
        SELECT device_type, list(DISTINCT date - DATE '2017-01-01') AS seen, unnest(range(8))::INT AS day_offset
        FROM page_hits WHERE date BETWEEN '2017-01-01' AND '2017-01-08' GROUP BY device_type, userid)
    GROUP BY ALL
"""

ORDER_LINES = """
    SELECT sessionid, timestamp, unnest(products, recursive := true) FROM page_hits WHERE path1 = 'purchase'
"""

PRODUCT_REVENUE = f"""
    SELECT id, sum(quantity)::BIGINT AS pieces, sum(price * quantity)::BIGINT AS revenue
    FROM ({ORDER_LINES}) GROUP BY ALL
"""

BASKET_SIZE_QUANTILES = """
    SELECT device_type, count(*) AS orders, quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50,
        quantile_cont(n, 0.75) AS p75, quantile_cont(n, 0.95) AS p95
    FROM (SELECT device_type, len(products) AS n FROM page_hits WHERE path1 = 'purchase') GROUP BY ALL
"""

RANKED_BASKETS = """
    SELECT sessionid, timestamp, coalesce(array_to_string(
        [n || ':' || line[2] FOR line, n IN list_reverse_sort([[p.price, p.id] FOR p IN products])], ' '), '')
        AS products
    FROM page_hits WHERE path1 = 'purchase'
"""

NUMBERED_ORDERS = f"""
    SELECT *, count(*) OVER (PARTITION BY userid) + 1 - from_first AS from_latest
    FROM (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY timestamp, cents) AS from_first FROM ({_ORDERS}))
"""

ORDERS_WITH_CUSTOMER_TOTALS = f"""
    FROM ({_ORDERS}) JOIN (
        SELECT userid, count(*) AS orders, sum(cents)::BIGINT AS total_cents, min(timestamp) AS customer_since
        FROM ({_ORDERS}) GROUP BY ALL) USING (userid)
"""
