"""DuckDB reference SQL for the spatial queries, written for readability rather than speed."""

VALID_POINTS = """
    SELECT trunc(x)::INT AS x, trunc(y)::INT AS y, seen_at::DATE AS seen_on
    FROM points
    WHERE trunc(x) BETWEEN 1 AND 10000 AND trunc(y) BETWEEN 1 AND 10000
"""


def build_grid_ctes(
    points_sql: str = VALID_POINTS,
    size: int = 20,
    radius: int = 1,
    part: str = "0",
    score: str = "point_count * neighbor_count / neighbor_sum",
) -> str:
    """Build a WITH clause that bins ``points_sql`` and ranks the ``top`` cells per ``part``."""
    cells_per_side = 10000 // size

    def build_neighbors_sql(cte_name: str) -> str:
        return f"""
            SELECT c.*, cell_id + down * {cells_per_side} + across AS neighbor_id
            FROM {cte_name} c,
                generate_series(-{radius}, {radius}) d(down),
                generate_series(-{radius}, {radius}) a(across)
            WHERE (down <> 0 OR across <> 0)
                AND (cell_id - 1) // {cells_per_side} + down BETWEEN 0 AND {cells_per_side - 1}
                AND (cell_id - 1) % {cells_per_side} + across BETWEEN 0 AND {cells_per_side - 1}
        """

    return f"""
        WITH RECURSIVE binned AS (
            SELECT *, {part} AS part,
                ({cells_per_side} * ((10000 - y) // {size}) + (x - 1) // {size} + 1)::BIGINT AS cell_id
            FROM ({points_sql})
            WHERE {part} IS NOT NULL
        ),
        counts AS (SELECT part, cell_id, count(*) AS point_count FROM binned GROUP BY ALL),
        edges AS ({build_neighbors_sql("counts")}),
        reached AS (SELECT part, cell_id FROM counts UNION SELECT part, neighbor_id FROM edges),
        surroundings AS (
            SELECT r.part, r.cell_id, coalesce(sum(c.point_count), 0)::BIGINT AS neighbor_sum,
                count(*)::INT AS neighbor_count
            FROM ({build_neighbors_sql("reached")}) r
            LEFT JOIN counts c ON c.part = r.part AND c.cell_id = r.neighbor_id
            GROUP BY ALL
        ),
        totals AS (
            SELECT * REPLACE (coalesce(point_count, 0) AS point_count)
            FROM surroundings LEFT JOIN counts USING (part, cell_id)
        ),
        scores AS (SELECT *, {score} AS score FROM totals WHERE neighbor_sum > 0),
        top AS (
            SELECT *, row_number() OVER (PARTITION BY part ORDER BY score DESC, cell_id)::INT place
            FROM scores
            QUALIFY place <= 100
        ),
        top_pairs AS (
            SELECT t.cell_id, t.score, neighbor_id, s.score AS neighbor_score,
                s.point_count * s.neighbor_count * 10000 // s.neighbor_sum AS scaled_score
            FROM ({build_neighbors_sql("top")}) t JOIN scores s ON s.part = t.part AND s.cell_id = neighbor_id
        )
    """


_GRID = build_grid_ctes()
_DAILY_GRID = build_grid_ctes(part="seen_on")
_RANKING_COLUMNS = "cell_id, place, point_count, score"

ASSIGN_CELLS = """
    SELECT x, y, (10000 - trunc(y)::INT) // 20 AS cell_row, (trunc(x)::INT - 1) // 20 AS cell_col,
        (500 * cell_row + cell_col + 1)::BIGINT AS cell_id
    FROM points
    WHERE trunc(x) BETWEEN 1 AND 10000 AND trunc(y) BETWEEN 1 AND 10000
"""

CELL_COUNTS = f"{_GRID} SELECT cell_id, point_count FROM counts"

DAILY_CELL_COUNTS = (
    f"{_DAILY_GRID} SELECT part AS seen_on, cell_id, point_count FROM counts"
)

EXPAND_NEIGHBORS = f"""{_GRID}
    SELECT e.cell_id, neighbor_id, coalesce(c.point_count, 0) AS neighbor_points
    FROM edges e LEFT JOIN counts c ON c.cell_id = neighbor_id
"""

SCATTER_COUNTS = f"""{_GRID}
    SELECT cell_id, point_count AS own, 0::BIGINT AS other FROM counts
    UNION ALL
    SELECT neighbor_id, 0, point_count FROM edges
"""

COUNT_NEIGHBORS = f"""{_GRID}
    SELECT cell_id, point_count, neighbor_count FROM totals WHERE point_count > 0
"""

NEIGHBORHOOD_TOTALS = f"""{_GRID}
    SELECT cell_id, point_count, neighbor_sum, neighbor_count FROM totals
"""

DROP_ISOLATED_CELLS = f"{_GRID} SELECT cell_id, point_count, neighbor_sum FROM scores"

ISOLATED_CELLS = (
    f"{_GRID} SELECT cell_id, point_count FROM totals WHERE neighbor_sum = 0"
)

RELATIVE_DENSITY = f"{_GRID} SELECT cell_id, score FROM scores"

TOP_CELLS = f"""{_GRID}
    SELECT cell_id, point_count, neighbor_sum, neighbor_count, score, place FROM top
"""

HOTSPOTS = f"{_GRID} SELECT {_RANKING_COLUMNS} FROM top"

NEIGHBOR_SCORES = f"{_GRID} SELECT cell_id, neighbor_id, neighbor_score FROM top_pairs"

HOTSPOT_NEIGHBORS = f"""{_GRID}
    SELECT cell_id, count(*)::INT AS scored_neighbors,
        string_agg(
            printf('{{%d:%d.%04d}}', neighbor_id, scaled_score // 10000, scaled_score % 10000),
            ';' ORDER BY neighbor_id
        ) AS report
    FROM top_pairs
    GROUP BY cell_id
"""

HOTSPOTS_FINE_GRID = f"{build_grid_ctes(size=1)} SELECT {_RANKING_COLUMNS} FROM top"

HOTSPOTS_BY_CELL_SIZE = " UNION ALL ".join(
    f"({build_grid_ctes(size=size)} SELECT {size} AS cell_size, {_RANKING_COLUMNS} FROM top)"
    for size in (10, 20, 50, 100, 500)
)

HOTSPOTS_WIDE_NEIGHBORHOOD = f"""{build_grid_ctes(radius=5)}
    SELECT cell_id, place, point_count, neighbor_count, score FROM top
"""

HOTSPOTS_PER_BLOCK = f"""{_GRID}
    SELECT ((cell_id - 1) // 500 // 50 * 10 + (cell_id - 1) % 500 // 50 + 1)::INT AS block_id,
        cell_id,
        row_number() OVER (PARTITION BY block_id ORDER BY score DESC, cell_id)::INT AS place,
        score
    FROM scores
    QUALIFY place <= 5
"""

HOTSPOT_PROFILES = f"""{_GRID},
    members AS (
        SELECT cell_id, x, y, count(*) OVER (PARTITION BY x, y) AS copies
        FROM binned SEMI JOIN top USING (cell_id)
    )
    SELECT cell_id, count(*) AS point_count, count(DISTINCT (x, y)) AS location_count,
        avg(x) AS mean_x, avg(y) AS mean_y,
        first(x ORDER BY copies DESC, x, y) AS top_x,
        first(y ORDER BY copies DESC, x, y) AS top_y,
        max(copies) AS top_count
    FROM members
    GROUP BY cell_id
"""

HOTSPOT_SIGNIFICANCE = f"""{_GRID},
    moments AS (
        SELECT avg(coalesce(point_count, 0)) AS m, stddev_pop(coalesce(point_count, 0)) AS s
        FROM generate_series(1, 250000) g(cell_id) LEFT JOIN counts USING (cell_id)
    ),
    sums AS (
        SELECT cell_id, point_count + neighbor_sum AS local_sum, neighbor_count + 1 AS w FROM totals
    )
    SELECT cell_id, local_sum,
        (local_sum - w * m) / (s * sqrt(w * (250000 - w) / 249999)) AS z_score
    FROM sums, moments
    WHERE s > 0 AND z_score > 1.96
"""

DAILY_HOTSPOTS = f"{_DAILY_GRID} SELECT part AS seen_on, {_RANKING_COLUMNS} FROM top"

HOTSPOT_PERSISTENCE = f"""{_DAILY_GRID},
    top_days AS (
        SELECT cell_id, part AS day FROM scores
        WHERE point_count > 0
        QUALIFY row_number() OVER (PARTITION BY part ORDER BY score DESC, cell_id) <= 100
    ),
    runs AS (
        SELECT cell_id, day, 1 AS days FROM top_days
        UNION ALL
        SELECT t.cell_id, t.day, days + 1
        FROM runs r JOIN top_days t ON t.cell_id = r.cell_id AND t.day = r.day + 1
    )
    SELECT cell_id, count(DISTINCT day)::INT AS top_days, min(day) AS first_day,
        max(day) AS last_day, max(days) AS longest_run
    FROM runs
    GROUP BY cell_id
"""

DENSITY_PYRAMID = f"""
    WITH levels AS (
        SELECT s, lead(s) OVER (ORDER BY s) AS p
        FROM unnest([5, 10, 20, 100, 500, 2500, 10000]) sizes(s)
    )
    SELECT s AS cell_size,
        (10000 // s * ((10000 - y) // s) + (x - 1) // s + 1)::BIGINT AS cell_id,
        (10000 // p * ((10000 - y) // p) + (x - 1) // p + 1)::BIGINT AS parent_id,
        count(*) AS point_count
    FROM ({VALID_POINTS}), levels
    GROUP BY ALL
"""

SMOOTHED_DENSITY = f"""{_GRID},
    links AS (
        SELECT r * 500 + c + 1 AS cell_id, (r + down) * 500 + c + across + 1 AS target,
            CASE WHEN down = 0 AND across = 0 THEN 0.5
                ELSE 0.5 / (count(*) OVER (PARTITION BY r, c) - 1) END::DOUBLE AS share
        FROM range(500) rows_(r), range(500) cols_(c), range(-1, 2) d(down), range(-1, 2) a(across)
        WHERE r + down BETWEEN 0 AND 499 AND c + across BETWEEN 0 AND 499
    ),
    steps AS (
        SELECT 0 AS step, cell_id, point_count::DOUBLE AS density FROM counts
        UNION ALL
        SELECT step + 1, target, sum(density * share)
        FROM steps JOIN links USING (cell_id)
        WHERE step < 10
        GROUP BY step, target
    )
    SELECT cell_id, density FROM steps WHERE step = 10
"""

DENSE_REGIONS = f"""{_GRID},
    dense AS (SELECT * FROM counts WHERE point_count * 125000 >= (SELECT count(*) FROM binned)),
    links AS (
        SELECT cell_id, neighbor_id FROM edges
        WHERE cell_id IN (SELECT cell_id FROM dense) AND neighbor_id IN (SELECT cell_id FROM dense)
    ),
    floods AS (
        SELECT cell_id AS origin, cell_id FROM dense
        WHERE cell_id NOT IN (SELECT cell_id FROM links WHERE neighbor_id < cell_id)
        UNION
        SELECT origin, neighbor_id FROM floods JOIN links USING (cell_id)
    ),
    members AS (SELECT cell_id, min(origin) AS region_id FROM floods GROUP BY cell_id)
    SELECT cell_id, region_id, count(*) OVER region AS region_cells,
        (sum(point_count) OVER region)::BIGINT AS region_points
    FROM members JOIN dense USING (cell_id)
    WINDOW region AS (PARTITION BY region_id)
"""

DENSITY_BASINS = f"""{_GRID},
    moves AS (
        SELECT neighbor_id AS here, first(cell_id ORDER BY point_count DESC, cell_id) AS there
        FROM (FROM edges UNION ALL SELECT *, cell_id FROM counts)
        GROUP BY neighbor_id
    ),
    climbs AS (
        SELECT cell_id, point_count, cell_id AS here, 0 AS moves FROM counts
        UNION ALL
        SELECT cell_id, point_count, there, climbs.moves + 1
        FROM climbs JOIN moves USING (here)
        WHERE there <> here
    )
    SELECT cell_id, here AS peak_id, climbs.moves AS move_count,
        (sum(point_count) OVER (PARTITION BY here))::BIGINT AS basin_points
    FROM climbs JOIN moves USING (here)
    WHERE there = here
"""

_LOCATIONS = f"""
    WITH RECURSIVE locations AS (
        SELECT x, y, (10000 * (10000 - y) + x)::BIGINT AS id, count(*) AS point_count
        FROM ({VALID_POINTS})
        GROUP BY x, y
    ),
    probes AS (
        SELECT id, x + dx AS x, y + dy AS y
        FROM locations, range(-5, 6) xs(dx), range(-5, 6) ys(dy)
        WHERE dx * dx + dy * dy <= 25
    ),
    near AS (SELECT p.id, l.id AS other, point_count FROM probes p JOIN locations l USING (x, y)),
    densities AS (SELECT id, sum(point_count)::BIGINT AS nearby_count FROM near GROUP BY id)
"""

LOCATION_DENSITY = f"""{_LOCATIONS}
    SELECT x, y, point_count, nearby_count FROM locations JOIN densities USING (id)
"""

LOCATION_CLUSTERS = f"""{_LOCATIONS},
    cores AS (
        SELECT id FROM densities
        WHERE nearby_count >= 5
            AND nearby_count * 100000 >= (SELECT sum(point_count) FROM locations)
    ),
    near_cores AS (SELECT id, other FROM near WHERE other IN (FROM cores)),
    floods AS (
        SELECT id AS origin, id FROM cores
        WHERE id NOT IN (SELECT id FROM near_cores WHERE other < id)
        UNION
        SELECT origin, other FROM floods JOIN near_cores USING (id)
    ),
    core_labels AS (SELECT id AS other, min(origin) AS cluster_id FROM floods GROUP BY id),
    labels AS (
        SELECT id, min(cluster_id) AS cluster_id
        FROM near_cores JOIN core_labels USING (other)
        GROUP BY id
    )
    SELECT x, y, point_count,
        CASE WHEN id IN (FROM cores) THEN 'core'
            WHEN cluster_id IS NOT NULL THEN 'border'
            ELSE 'noise' END AS kind,
        cluster_id
    FROM locations LEFT JOIN labels USING (id)
"""

CELL_SURGES = f"""
    WITH days AS (
        SELECT (500 * ((10000 - y) // 20) + (x - 1) // 20 + 1)::BIGINT AS cell_id, seen_on,
            count(*) AS own
        FROM ({VALID_POINTS})
        WHERE seen_on IS NOT NULL
        GROUP BY ALL
    ),
    sums AS (
        SELECT *, sum(own) OVER (PARTITION BY cell_id ORDER BY seen_on) AS own_so_far,
            sum(own) OVER (PARTITION BY cell_id) AS c,
            sum(own) OVER (PARTITION BY seen_on) AS on_date,
            sum(own) OVER (ORDER BY seen_on) AS all_so_far,
            sum(own) OVER () AS n
        FROM days
    ),
    periods AS (
        SELECT cell_id, a.seen_on AS first_day, b.seen_on AS last_day, a.c,
            (b.own_so_far - a.own_so_far + a.own)::BIGINT AS o,
            a.c * (b.all_so_far - a.all_so_far + a.on_date) / a.n AS e
        FROM sums a JOIN sums b USING (cell_id)
        WHERE a.seen_on <= b.seen_on
    )
    SELECT cell_id, first_day, last_day, o AS point_count, e AS expected_count,
        o * ln(o / e) + if(o = c, 0, (c - o) * ln((c - o) / (c - e))) AS score
    FROM periods
    WHERE o > e
    QUALIFY score > 12
        AND row_number() OVER (PARTITION BY cell_id ORDER BY score DESC, first_day, last_day) = 1
"""
