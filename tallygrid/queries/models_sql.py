"""DuckDB reference SQL for the model queries, excluding their prediction columns."""

SEGMENTED_CUSTOMERS = """
    SELECT cust_id, count(*) AS base_count, count(*) FILTER (trans_total > 600) AS high_count,
        avg(trans_total) AS avg_total
    FROM transaction_records
    WHERE isfinite(trans_total) AND trans_total >= 200 AND cust_id IS NOT NULL
    GROUP BY cust_id
"""

LAST_WEEK_TRANSACTIONS = """
    SELECT trans_id, trans_num_items, trans_desc, trans_total > 600 AS is_high
    FROM transaction_records
    WHERE isfinite(trans_total)
    QUALIFY trans_at::DATE > max(trans_at::DATE) OVER () - 7
"""
