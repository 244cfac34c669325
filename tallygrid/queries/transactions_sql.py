"""DuckDB reference SQL for the transaction queries."""

_FIELDS = "trans_id, cust_id, trans_total, trans_num_items, trans_desc"
_QUALIFYING = (
    "(FROM transaction_records WHERE isfinite(trans_total) AND trans_total >= 200)"
)
_CLEANED = """(
    SELECT * REPLACE (CASE WHEN isfinite(trans_total) THEN trans_total END AS trans_total)
    FROM transaction_records
)"""
_COUNTS = "count(*) AS base_count, count(*) FILTER (trans_total > 600) AS high_count"
_STATISTICS = """
    sum(trans_total) AS sum_total, avg(trans_total) AS avg_total,
    min(trans_total) AS min_total, max(trans_total) AS max_total
"""

QUALIFYING_TRANSACTIONS = f"SELECT {_FIELDS} FROM {_QUALIFYING}"

HIGH_VALUE_TRANSACTIONS = f"SELECT {_FIELDS} FROM {_QUALIFYING} WHERE trans_total > 600"

LARGEST_TRANSACTIONS = f"""
    {HIGH_VALUE_TRANSACTIONS}
    ORDER BY trans_total DESC, trans_id NULLS FIRST, cust_id NULLS FIRST,
        trans_num_items NULLS FIRST, trans_desc NULLS FIRST
    LIMIT 20
"""

DISTINCT_TRANSACTIONS = f"SELECT DISTINCT {_FIELDS} FROM {_CLEANED}"

ITEM_COUNT_STATS = f"SELECT trans_num_items, {_STATISTICS} FROM {_CLEANED} GROUP BY ALL"

BASKET_REPORT = f"SELECT trans_num_items, {_STATISTICS} FROM {_QUALIFYING} GROUP BY ALL"

CUSTOMER_COUNTS = f"SELECT cust_id, {_COUNTS} FROM {_QUALIFYING} GROUP BY cust_id"

HIGH_VALUE_COUNTS = f"""
    SELECT cust_id, count(*) AS transaction_count FROM ({HIGH_VALUE_TRANSACTIONS}) GROUP BY cust_id
"""

DISTINCT_CUSTOMERS = f"""
    SELECT DISTINCT cust_id FROM ({HIGH_VALUE_TRANSACTIONS}) WHERE cust_id IS NOT NULL
"""

HIGH_VALUE_CUSTOMERS = f"""
    SELECT * FROM ({CUSTOMER_COUNTS}) WHERE cust_id IS NOT NULL AND 3 * high_count > base_count
"""

VIEW_SIZES = f"""
    SELECT 'base' AS view_name, count(*) AS row_count FROM transaction_records
    UNION ALL SELECT 'T1', count(*) FROM ({QUALIFYING_TRANSACTIONS})
    UNION ALL SELECT 'T2', count(*) FROM ({BASKET_REPORT})
    UNION ALL SELECT 'T3', count(*) FROM ({CUSTOMER_COUNTS})
    UNION ALL SELECT 'T4', count(*) FROM ({HIGH_VALUE_TRANSACTIONS})
    UNION ALL SELECT 'T5', count(*) FROM ({HIGH_VALUE_COUNTS})
    UNION ALL SELECT 'T6', count(*) FROM ({HIGH_VALUE_CUSTOMERS})
"""

BASKET_REPORT_BY_DAY = f"""
    WITH dated AS (SELECT *, trans_at::DATE AS day FROM {_QUALIFYING} WHERE trans_at IS NOT NULL),
    grains(grain, trans_on, trans_num_items, trans_total) AS (
        SELECT 'day_items', day, trans_num_items, trans_total FROM dated
        UNION ALL SELECT 'day', day, NULL, trans_total FROM dated
        UNION ALL SELECT 'items', NULL, trans_num_items, trans_total FROM dated
        UNION ALL SELECT 'all', NULL, NULL, trans_total FROM dated
    )
    SELECT grain, trans_on, trans_num_items, count(*) AS transaction_count, {_STATISTICS}
    FROM grains
    GROUP BY ALL
"""

SLIDING_BASKET_REPORT = f"""
    SELECT trans_at::DATE - back::INT AS window_start, trans_num_items,
        count(*) AS transaction_count, {_STATISTICS}
    FROM {_QUALIFYING}, range(7) days(back)
    WHERE trans_at IS NOT NULL
    GROUP BY ALL
"""

BASKET_REPORT_BY_CUSTOMER_CLASS = f"""
    SELECT
        CASE WHEN cust_id IS NULL THEN 'unknown'
            WHEN base_count IS NULL THEN 'other'
            ELSE 'high_value' END AS customer_class,
        trans_num_items, count(*) AS transaction_count, count(DISTINCT cust_id) AS customer_count,
        sum(trans_total) AS sum_total, avg(trans_total) AS avg_total
    FROM {_QUALIFYING} LEFT JOIN ({HIGH_VALUE_CUSTOMERS}) USING (cust_id)
    GROUP BY ALL
"""

BASKET_QUANTILES = f"""
    SELECT trans_num_items, n AS transaction_count, totals[(50 * n + 99) // 100] AS p50_total,
        totals[(90 * n + 99) // 100] AS p90_total, totals[(99 * n + 99) // 100] AS p99_total
    FROM (
        SELECT trans_num_items, count(*) AS n, list(trans_total ORDER BY trans_total) AS totals
        FROM {_QUALIFYING}
        GROUP BY ALL
    )
"""

# Exact rows used to measure the accuracy of the two approximate queries.
FINITE_TOTALS = (
    f"SELECT trans_num_items, trans_total FROM {_CLEANED} WHERE trans_total IS NOT NULL"
)

DATED_BUYERS = f"""
    SELECT trans_at::DATE AS trans_on, cust_id FROM {_QUALIFYING}
    WHERE cust_id IS NOT NULL AND trans_at IS NOT NULL
"""

TOTAL_BY_ITEMS_FIT = f"""
    WITH used AS (
        SELECT trans_total AS y, trans_num_items AS x FROM {_QUALIFYING} WHERE x IS NOT NULL
    ),
    line AS (
        SELECT regr_intercept(y, x) AS a, regr_slope(y, x) AS b FROM used
        HAVING count(DISTINCT x) > 1
    )
    SELECT count(*) AS transaction_count, max(a) AS intercept, max(b) AS slope,
        sqrt(avg((y - a - b * x) ** 2)) AS rmse
    FROM used LEFT JOIN line ON true
"""

HIGH_VALUE_THRESHOLD_SWEEP = f"""
    WITH settings AS (
        FROM unnest([0, 100, 200, 300]) a(min_total), unnest([400, 600, 800, 1000]) b(high_total),
            unnest([2, 3, 4]) c(factor)
    ),
    counts AS (
        SELECT settings.*, cust_id, count(*) FILTER (trans_total >= min_total) AS b,
            count(*) FILTER (trans_total > high_total) AS h
        FROM settings LEFT JOIN {_CLEANED} ON cust_id IS NOT NULL
        GROUP BY ALL
    )
    SELECT min_total, high_total, factor, count(*) FILTER (b > 0) AS base_customers,
        count(*) FILTER (factor * h > b) AS flagged_customers
    FROM counts
    GROUP BY min_total, high_total, factor
"""

TOP_CUSTOMERS = f"""
    SELECT cust_id, row_number() OVER (ORDER BY spend DESC, cust_id)::INT AS place, spend,
        spend / sum(spend) OVER () AS spend_share, base_count, high_count
    FROM (
        SELECT cust_id, round(sum(trans_total), 2) AS spend, {_COUNTS}
        FROM {_QUALIFYING}
        WHERE cust_id IS NOT NULL
        GROUP BY cust_id
    )
    QUALIFY place <= 100
"""

HIGH_VALUE_STATUS_CHANGES = f"""
    WITH states AS (
        SELECT DISTINCT cust_id, trans_at, count(*) OVER history AS base_count,
            count(*) FILTER (trans_total > 600) OVER history AS high_count
        FROM {_QUALIFYING}
        WHERE cust_id IS NOT NULL AND trans_at IS NOT NULL
        WINDOW history AS (PARTITION BY cust_id ORDER BY trans_at)
    ),
    changes AS (
        SELECT *, 3 * high_count > base_count AS flagged FROM states
        QUALIFY flagged <> lag(flagged, 1, false) OVER (PARTITION BY cust_id ORDER BY trans_at)
    )
    SELECT cust_id, row_number() OVER (PARTITION BY cust_id ORDER BY trans_at)::INT AS change_no,
        trans_at::DATE AS changed_on, flagged, base_count, high_count
    FROM changes
"""

WEEKLY_HIGH_VALUE_MOVEMENT = f"""
    WITH counts AS (
        SELECT cust_id, date_trunc('week', trans_at)::DATE AS week_start, {_COUNTS}
        FROM {_QUALIFYING}
        WHERE cust_id IS NOT NULL AND trans_at IS NOT NULL
        GROUP BY ALL
    ),
    weeks AS (
        SELECT week_start, coalesce(list(cust_id) FILTER (3 * high_count > base_count), []) AS ids
        FROM counts
        GROUP BY week_start
    ),
    compared AS (
        SELECT w.week_start, len(w.ids) AS flagged_now, coalesce(len(b.ids), 0) AS flagged_before,
            coalesce(len(list_intersect(w.ids, b.ids)), 0) AS stayed_count
        FROM weeks w LEFT JOIN weeks b ON b.week_start = w.week_start - 7
    )
    SELECT week_start, flagged_now - stayed_count AS entered_count, stayed_count,
        flagged_before - stayed_count AS left_count
    FROM compared
"""

DESCRIPTION_WORD_STATS = rf"""
    SELECT word, {_COUNTS}, avg(trans_total) AS avg_total
    FROM (
        SELECT trans_total, unnest(list_distinct(string_split(
            regexp_replace(trans_desc, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' '
        ))) AS word
        FROM {_QUALIFYING}
    )
    WHERE word <> ''
    GROUP BY word
"""

REPEATED_TRANSACTION_IDS = f"""
    SELECT trans_id, count(*) AS row_count,
        count(DISTINCT (cust_id, trans_total, trans_num_items, trans_desc)) AS version_count,
        count(DISTINCT cust_id) AS customer_count
    FROM {_CLEANED}
    WHERE trans_id IS NOT NULL
    GROUP BY trans_id
    HAVING row_count > 1
"""

CURRENT_TRANSACTIONS = f"""
    SELECT {_FIELDS} FROM {_CLEANED}
    WHERE trans_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trans_id
        ORDER BY arrived_at DESC, trans_total DESC NULLS LAST, cust_id DESC NULLS LAST,
            trans_num_items DESC NULLS LAST, trans_desc DESC NULLS LAST
    ) = 1
"""
