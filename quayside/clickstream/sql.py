"""Independent DuckDB reference queries that tests compare with the clickstream jobs' output.

Funnels, sequence patterns and overlaps use plain joins so that they do not duplicate the library's algorithms.
Queries named ``EXACT_...`` return exact values for the metrics that a job approximates.
"""

_ORDER_BY = "ORDER BY timestamp, path1, path2"
_URL = "path1 || '/' || path2"
_PRODUCT_LINES_CTE = "lines AS (SELECT sessionid, timestamp, path1, unnest(products, recursive := true) FROM page_hits)"


def build_funnel_depths_cte(keys: str, seconds: int) -> str:
    """Build the ``depths`` CTE by matching the earliest eligible hit of each later step from every product hit."""
    first_step_sql = f"SELECT DISTINCT {keys}, epoch(timestamp) AS t1, t1 AS t FROM page_hits WHERE path1 = 'product'"
    step_ctes = [f"s1 AS ({first_step_sql})"]
    for step, page_type in enumerate(("basket", "checkout", "purchase"), start=2):
        step_ctes.append(
            f"""s{step} AS (
            SELECT {keys}, t1, min(epoch(timestamp)) AS t FROM s{step - 1} JOIN page_hits USING ({keys})
            WHERE path1 = '{page_type}' AND epoch(timestamp) BETWEEN t AND t1 + {seconds} GROUP BY ALL)"""
        )
    reached_steps_sql = " UNION ALL ".join(
        f"SELECT {keys}, {step} FROM s{step}" for step in range(1, 5)
    )
    return f"""{", ".join(step_ctes)},
        depths AS (
            SELECT {keys}, max(d) AS depth
            FROM (SELECT {keys}, 0 AS d FROM page_hits UNION ALL {reached_steps_sql}) GROUP BY ALL)"""


def _build_trace_sql(sessions: str) -> str:
    return f"""
        SELECT userid, sessionid, row_number() OVER (PARTITION BY userid, sessionid {_ORDER_BY}) AS eventnumber,
            timestamp, {_URL} AS url
        FROM page_hits SEMI JOIN ({sessions}) USING (userid, sessionid)
    """


def _build_retention_sql(days: int, end_date: str) -> str:
    return f"""
        SELECT userid, array_to_string([(0 IN seen AND day IN seen)::INT FOR day IN range({days})], '') AS retention
        FROM (SELECT userid, list(DISTINCT date - DATE '2017-01-01') AS seen FROM page_hits
            WHERE date BETWEEN '2017-01-01' AND '{end_date}' GROUP BY userid)
    """


EXACT_TRAFFIC_OVERVIEW = """
    SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS hits,
        count(DISTINCT userid) AS users, count(DISTINCT sessionid) AS sessions
    FROM page_hits
"""

EXACT_TRAFFIC_PROFILE = f"""
    WITH {_PRODUCT_LINES_CTE}
    SELECT count(*) AS hits, min(timestamp) AS first_time, max(timestamp) AS last_time,
        count(DISTINCT userid) AS users, count(DISTINCT sessionid) AS sessions, count(DISTINCT ip_hash) AS ips,
        count(DISTINCT useragentid) AS agents, count(DISTINCT external_userid) AS logins,
        (SELECT count(DISTINCT id) FROM lines) AS products, (SELECT count(DISTINCT category) FROM lines) AS categories
    FROM page_hits
"""

EXACT_PAGE_TYPE_PROFILE = """
    SELECT path1, count(*) AS hits, count(DISTINCT path2) AS subpages,
        coalesce(min(path2) FILTER (path2 <> ''), '') AS sample_subpage, count(DISTINCT userid) AS users
    FROM page_hits GROUP BY path1
"""

EXACT_ACTIVE_USERS = """
    SELECT count(DISTINCT userid) FILTER (date = '2017-01-01') AS users_today,
        count(DISTINCT userid) FILTER (date >= '2016-12-25') AS users_last_week,
        count(DISTINCT userid) FILTER (date >= '2016-12-02') AS users_last_month
    FROM page_hits
"""

EXACT_ROLLING_ACTIVE_USERS = """
    SELECT d.date, count(DISTINCT userid) FILTER (h.date = d.date) AS users_today,
        count(DISTINCT userid) FILTER (h.date >= d.date - 7) AS users_last_week,
        count(DISTINCT userid) AS users_last_month
    FROM (SELECT DISTINCT date FROM page_hits) d JOIN page_hits h ON h.date BETWEEN d.date - 30 AND d.date
    GROUP BY d.date
"""

HITS_BY_PAGE_TYPE = "SELECT path1, count(*) AS hits FROM page_hits GROUP BY ALL"

HITS_BY_DEVICE = "SELECT device_type, count(*) AS hits FROM page_hits GROUP BY ALL"

TOP_REFERRERS = "SELECT ref_domain, count(*) AS hits FROM page_hits GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 30"

PURCHASED_CATEGORIES = f"""
    WITH {_PRODUCT_LINES_CTE}
    SELECT category, min(price) AS min_price, max(price) AS max_price, count(*) AS lines
    FROM lines WHERE path1 = 'purchase' GROUP BY ALL ORDER BY 4 DESC, 1 LIMIT 20
"""

CATEGORY_SALES = f"""
    WITH {_PRODUCT_LINES_CTE}
    SELECT category, min(price) AS min_price, max(price) AS max_price, count(DISTINCT id) AS products,
        count(DISTINCT (sessionid, timestamp)) FILTER (path1 = 'purchase') AS sales
    FROM lines GROUP BY ALL ORDER BY sales DESC, category LIMIT 20
"""

PURCHASES_BY_WEEKDAY = """
    SELECT isodow(date)::INT AS week_day, count(*) AS purchases FROM page_hits WHERE path1 = 'purchase' GROUP BY ALL
"""

ACTIVITY_PER_USER = "SELECT userid, count(*) AS hits, count(DISTINCT sessionid) AS sessions FROM page_hits GROUP BY ALL"

FIRST_BUYING_SESSION_TRACE = f"""
    SELECT sessionid, timestamp, * EXCLUDE (sessionid, timestamp, products), len(products)::INT AS product_count
    FROM page_hits WHERE sessionid = (SELECT min(sessionid) FROM page_hits WHERE path1 = 'purchase') {_ORDER_BY}
"""

SESSION_EVENT_CONTEXT = f"""
    WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY date, sessionid {_ORDER_BY}) AS eventnumber FROM page_hits)
    SELECT date, sessionid, eventnumber, count(*) OVER whole - eventnumber + 1 AS reversed_eventnumber,
        count(*) OVER whole AS events_count,
        coalesce(hex(min(IF(path1 = 'purchase', epoch(timestamp)::BIGINT, NULL)) OVER whole), '') AS orderid,
        timestamp, path1, path2,
        (epoch(lead(timestamp) OVER (whole ORDER BY eventnumber)) - epoch(timestamp))::BIGINT AS time_on_page
    FROM numbered WINDOW whole AS (PARTITION BY date, sessionid)
"""

TIMES_ON_PAGE = f"""
    SELECT path1, (epoch(lead(timestamp) OVER (PARTITION BY sessionid {_ORDER_BY})) - epoch(timestamp))::BIGINT AS seconds
    FROM page_hits QUALIFY seconds NOTNULL
"""

SESSION_ENTRY_EXIT = f"""
    SELECT sessionid, first({_URL} {_ORDER_BY}) AS first_url, last({_URL} {_ORDER_BY}) AS last_url, count(*) AS hits
    FROM page_hits GROUP BY sessionid
"""

TOP_EXIT_PAGES = f"""
    SELECT last_url, count(*) AS sessions FROM ({SESSION_ENTRY_EXIT}) GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
"""

PEAK_CONCURRENT_SESSIONS = """
    WITH spans AS (SELECT min(timestamp) AS opened, max(timestamp) AS closed FROM page_hits GROUP BY sessionid),
    peak AS (
        SELECT instant, count(*) AS n
        FROM (SELECT DISTINCT opened AS instant FROM spans) JOIN spans ON opened <= instant AND instant < closed
        GROUP BY ALL ORDER BY n DESC, instant LIMIT 1)
    SELECT coalesce((SELECT n FROM peak), 0) AS peak_sessions, (SELECT instant FROM peak) AS peak_time,
        min(opened) AS first_time, max(closed) AS last_time
    FROM spans
"""

HOURLY_PEAK_SESSIONS = """
    WITH spans AS (
        SELECT min(timestamp) AS opened, max(timestamp) AS closed,
            to_timestamp(floor(epoch(min(timestamp)) / 3600) * 3600) AS hour
        FROM page_hits WHERE date BETWEEN '2017-01-01' AND '2017-01-03' GROUP BY sessionid),
    open_at AS (
        SELECT s.hour, count(o.opened) AS n
        FROM (SELECT DISTINCT hour, opened FROM spans) s
        LEFT JOIN spans o ON o.hour = s.hour AND o.opened <= s.opened AND s.opened < o.closed
        GROUP BY s.hour, s.opened)
    SELECT hour, max(n) AS peak_sessions, repeat(chr(9608), least(80, greatest(0, 80 * (max(n) - 10) // 890))) AS bar
    FROM open_at GROUP BY hour
"""

CHECKOUT_TIMES = """
    SELECT sessionid, min(timestamp) FILTER (path1 = 'checkout') AS checkout_begin_time,
        min(timestamp) FILTER (path1 = 'purchase') AS purchase_time
    FROM page_hits GROUP BY sessionid HAVING bool_or(path1 IN ('checkout', 'purchase'))
"""

CHECKOUT_DURATION_QUANTILES = f"""
    SELECT count(s) AS sessions, quantile_cont(s, 0.05) AS p05, quantile_cont(s, 0.2) AS p20,
        quantile_cont(s, 0.5) AS p50, quantile_cont(s, 0.95) AS p95
    FROM (SELECT epoch(purchase_time) - epoch(checkout_begin_time) AS s FROM ({CHECKOUT_TIMES}))
"""

PURCHASE_BEFORE_CHECKOUT = """
    SELECT userid, sessionid FROM page_hits GROUP BY ALL
    HAVING min(timestamp) FILTER (path1 = 'purchase') < min(timestamp) FILTER (path1 = 'checkout')
"""

PURCHASE_BEFORE_CHECKOUT_TRACE = _build_trace_sql(PURCHASE_BEFORE_CHECKOUT)

# Product hits sort first within a second, so only the checkout-to-product step needs a strictly later timestamp.
_NEXT_STEP_TEMPLATE = """
    SELECT userid, sessionid, min(timestamp) AS t FROM page_hits JOIN {} USING (userid, sessionid) WHERE {} GROUP BY ALL
"""
REPEAT_CHECKOUT_SESSIONS = f"""
    WITH a AS (SELECT userid, sessionid, min(timestamp) AS t FROM page_hits WHERE path1 = 'product' GROUP BY ALL),
    b AS ({_NEXT_STEP_TEMPLATE.format("a", "path1 = 'checkout' AND timestamp >= a.t")}),
    c AS ({_NEXT_STEP_TEMPLATE.format("b", "path1 = 'product' AND timestamp > b.t")}),
    d AS ({_NEXT_STEP_TEMPLATE.format("c", "path1 = 'checkout' AND timestamp >= c.t")}),
    e AS ({_NEXT_STEP_TEMPLATE.format("d", "path1 = 'purchase' AND timestamp >= d.t")})
    SELECT userid, sessionid FROM e
"""

_SHORT_SESSIONS = (
    "SELECT userid, sessionid FROM page_hits GROUP BY ALL HAVING count(*) < 20"
)
REPEAT_CHECKOUT_TRACE = _build_trace_sql(
    f"({REPEAT_CHECKOUT_SESSIONS}) INTERSECT ({_SHORT_SESSIONS})"
)

FAST_CLICKER_TRACE = _build_trace_sql(
    f"WITH {build_funnel_depths_cte('userid, sessionid', 10)} SELECT * FROM depths WHERE depth = 4"
)

BROWSE_MOVES = """
    WITH pairs AS (
        SELECT userid, path1 || lead(path1) OVER (PARTITION BY userid ORDER BY timestamp, path1) AS pair
        FROM page_hits WHERE path1 IN ('category', 'product'))
    SELECT userid, coalesce(any_value(n), 0) AS moves, bool_or(path1 = 'purchase') AS buyer
    FROM page_hits
    LEFT JOIN (SELECT userid, count(*) AS n FROM pairs WHERE pair = 'categoryproduct' GROUP BY ALL) USING (userid)
    GROUP BY userid
"""

BROWSE_QUANTILES = f"""
    SELECT buyer, count(*) AS users, quantile_cont(moves, 0.25) AS p25, quantile_cont(moves, 0.5) AS p50,
        quantile_cont(moves, 0.75) AS p75
    FROM ({BROWSE_MOVES}) GROUP BY buyer
"""

PURCHASE_FUNNEL = f"""
    WITH {build_funnel_depths_cte("userid", 300)}
    SELECT count(*) AS users_overall, {", ".join(f"count(*) FILTER (depth >= {step}) AS users_step{step}" for step in range(5))}
    FROM depths
"""

CAMPAIGN_FUNNEL = f"""
    WITH {_PRODUCT_LINES_CTE}, {build_funnel_depths_cte("sessionid", 300)},
    landings AS (
        SELECT DISTINCT ON (sessionid) sessionid, utm_medium, utm_source
        FROM page_hits ORDER BY sessionid, timestamp, utm_medium DESC, utm_source DESC),
    sales AS (SELECT sessionid, sum(price * quantity) AS cents FROM lines WHERE path1 = 'purchase' GROUP BY ALL)
    SELECT utm_medium, utm_source, count(*) AS sessions,
        {", ".join(f"count(*) FILTER (depth >= {step}) AS step{step}" for step in range(1, 5))},
        coalesce(sum(cents), 0)::BIGINT AS revenue
    FROM landings JOIN depths USING (sessionid) LEFT JOIN sales USING (sessionid) GROUP BY ALL
"""

COHORT_USER_RETENTION = (
    f"SELECT * FROM ({_build_retention_sql(4, '2017-01-04')}) WHERE retention LIKE '1%'"
)

USER_RETENTION_FROM = _build_retention_sql(8, "2017-01-11")

COHORT_RETENTION_MATRIX = """
    WITH active AS (SELECT DISTINCT userid, date FROM page_hits)
    SELECT a.date AS cohort_date, day_offset, count(later.userid) AS users, count(later.userid) / count(*) AS retained
    FROM (SELECT *, unnest(range(8))::INT AS day_offset FROM active) a
    LEFT JOIN active later ON later.userid = a.userid AND later.date = a.date + day_offset
    GROUP BY ALL
"""

RETENTION_CURVE = f"""
    SELECT day_offset, coalesce(users, 0) AS users
    FROM (SELECT unnest(range(8))::INT AS day_offset)
    LEFT JOIN (SELECT * FROM ({COHORT_RETENTION_MATRIX}) WHERE cohort_date = '2017-01-01') USING (day_offset)
"""

MONTHLY_CONTENTS = """
    SELECT strftime(date, '%Y%m')::INT AS month, count(*) AS hits, count(DISTINCT sessionid) AS sessions,
        sum(len(products))::BIGINT AS product_lines, min(timestamp) AS first_time, max(timestamp) AS last_time
    FROM page_hits GROUP BY ALL
"""

PEAK_CONCURRENCY_TIME = (
    f"SELECT first_time, last_time, peak_time FROM ({PEAK_CONCURRENT_SESSIONS})"
)

BUYER_BROWSE_QUANTILES = (
    f"SELECT * EXCLUDE (buyer) FROM ({BROWSE_QUANTILES}) WHERE buyer"
)

NONBUYER_BROWSE_QUANTILES = (
    f"SELECT * EXCLUDE (buyer) FROM ({BROWSE_QUANTILES}) WHERE NOT buyer"
)
