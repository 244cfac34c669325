"""DuckDB reference SQL for the text file queries, defined over the line tables."""

from tallygrid.queries.spatial_sql import VALID_POINTS, build_grid_ctes
from tallygrid.queries.text_sql import WORD_COUNTS
from tallygrid.queries.transactions_sql import CUSTOMER_COUNTS

_WHITE_SPACE = r"[ \t-\r]*"
_PADDING = r"[\x00-\x20]*"


def _parse_decimal_sql(
    expr: str, sql_type: str = "DOUBLE", padding: str = _WHITE_SPACE
) -> str:
    pattern = rf"^{padding}([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){padding}$"
    cast_expr = f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS {sql_type})"
    return f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} END"


def _parse_integer_sql(expr: str, padding: str = _WHITE_SPACE) -> str:
    return (
        rf"try_cast(regexp_extract({expr}, '^{padding}([+-]?\d+){padding}$', 1) AS INT)"
    )


_POINTS = f"""(
    SELECT *, {_parse_decimal_sql("f[1]", "FLOAT")} AS x, {_parse_decimal_sql("f[2]", "FLOAT")} AS y
    FROM (SELECT *, string_split(regexp_replace(line, '[()]', '', 'g'), ',') AS f FROM point_lines)
)"""
_ON_GRID = "trunc(x) BETWEEN 1 AND 10000 AND trunc(y) BETWEEN 1 AND 10000"
_VALID_PARSED_POINTS = (
    f"SELECT trunc(x)::INT AS x, trunc(y)::INT AS y FROM {_POINTS} WHERE {_ON_GRID}"
)
_GRID = build_grid_ctes(_VALID_PARSED_POINTS)
_FLOAT_GRID = build_grid_ctes(
    _VALID_PARSED_POINTS,
    score="point_count::FLOAT / (neighbor_sum::FLOAT / neighbor_count::FLOAT)",
)
_TRANSACTIONS = "(SELECT *, string_split(line, ',') AS f FROM transaction_lines)"

PARSED_POINTS = (
    f"SELECT line_id, x, y FROM {_POINTS} WHERE x IS NOT NULL AND y IS NOT NULL"
)

POINT_FILE_VERDICTS = f"""
    SELECT file_name,
        CASE WHEN len(f) < 2 THEN 'short'
            WHEN x IS NULL OR y IS NULL THEN 'not_numeric'
            WHEN {_ON_GRID} THEN 'ok'
            ELSE 'off_grid' END AS verdict,
        count(*) AS line_count, min(line_id) AS first_line_id
    FROM {_POINTS}
    GROUP BY ALL
"""

CELL_COUNTS_OF_LINES = f"{_GRID} SELECT cell_id, point_count FROM counts"

HOTSPOTS_OF_LINES = f"{_GRID} SELECT cell_id, place, score FROM top"

HOTSPOT_REPORTS = (
    f"{_GRID} SELECT cell_id, score, neighbor_id, neighbor_score FROM top_pairs"
)

LEGACY_HOTSPOT_REPORTS = f"""{_FLOAT_GRID}
    SELECT cell_id, score, neighbor_id, neighbor_score FROM top_pairs
    WHERE cell_id < 24950 OR neighbor_id <= cell_id + 1
"""

PARSED_TRANSACTIONS = f"""
    SELECT line_id, f[1] AS trans_id, f[2] AS cust_id,
        {_parse_decimal_sql("f[3]", padding=_PADDING)} AS trans_total,
        {_parse_integer_sql("f[4]", padding=_PADDING)} AS trans_num_items,
        regexp_extract(f[5], '^{_PADDING}(.*?){_PADDING}$', 1) AS trans_desc
    FROM {_TRANSACTIONS}
    WHERE len(f) >= 5
"""

TRANSACTION_FILE_FAULTS = f"""
    SELECT file_name, count(*) AS line_count,
        count(*) FILTER (len(f) < 5) AS short_lines,
        count(*) FILTER (len(f) > 5) AS long_lines,
        count(*) FILTER (len(f) >= 5 AND f[2] = '') AS empty_customers,
        count(*) FILTER (len(f) >= 5 AND {_parse_decimal_sql("f[3]")} IS NULL) AS bad_totals,
        count(*) FILTER (len(f) >= 5 AND {_parse_integer_sql("f[4]")} IS NULL) AS bad_item_counts
    FROM {_TRANSACTIONS}
    GROUP BY file_name
"""

TRANSACTION_REPORTS = f"""
    WITH qualifying AS (
        SELECT f[2] AS customer, {_parse_decimal_sql("f[3]")} AS total, {_parse_integer_sql("f[4]")} AS items
        FROM {_TRANSACTIONS}
        WHERE len(f) >= 5 AND total >= 200
    )
    SELECT 'T2' AS report, coalesce(items::VARCHAR, 'null') AS group_key, sum(total) AS sum_total,
        avg(total) AS avg_total, min(total) AS min_total, max(total) AS max_total
    FROM qualifying
    GROUP BY items
    UNION ALL
    SELECT 'T6', customer, NULL, NULL, NULL, NULL FROM qualifying
    GROUP BY customer
    HAVING 3 * count(*) FILTER (total > 600) > count(*)
"""

LEGACY_TRANSACTION_REPORTS = f"""
    WITH kept AS (
        SELECT f, {_parse_decimal_sql("f[3]")} AS total FROM {_TRANSACTIONS}
        WHERE array_to_string(f[5:], '') <> ''
    )
    SELECT 'T2' AS report, f[4] AS group_key, sum(total) AS sum_total, avg(total) AS avg_total,
        min(f[3]) AS min_total, max(f[3]) AS max_total
    FROM kept
    GROUP BY f[4]
    UNION ALL
    SELECT DISTINCT 'T6', f[2], NULL, NULL, NULL, NULL FROM kept
"""

WRITTEN_POINT_LINES = f"""
    SELECT x || ',' || y AS line, count(*) AS copies FROM ({VALID_POINTS}) GROUP BY ALL
"""

WRITTEN_WORD_LINES = (
    f"SELECT '(' || word || ',' || word_count || ')' AS line FROM ({WORD_COUNTS})"
)

WRITTEN_CUSTOMER_LINES = f"""
    SELECT printf('[%s,%d,%d]', coalesce(cust_id::VARCHAR, 'null'), base_count, high_count) AS line
    FROM ({CUSTOMER_COUNTS})
"""
