"""Small edge-case tables. All rows, including the malformed ones, are synthetic test data."""

import random
from datetime import datetime, timedelta
from itertools import product
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

_TIME = pa.timestamp("us")
_LINE_SCHEMA = {"line_id": pa.int64(), "file_name": pa.string(), "line": pa.string()}
_SCHEMAS = {
    "points": {
        "x": pa.float32(),
        "y": pa.float32(),
        "seen_at": _TIME,
        "arrived_at": _TIME,
    },
    "transaction_records": {
        "trans_id": pa.int64(),
        "cust_id": pa.int64(),
        "trans_total": pa.float64(),
        "trans_num_items": pa.int32(),
        "trans_desc": pa.string(),
        "trans_at": _TIME,
        "arrived_at": _TIME,
    },
    "point_lines": _LINE_SCHEMA,
    "transaction_lines": _LINE_SCHEMA,
    "text_lines": _LINE_SCHEMA,
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
}

_FILE_NAMES = [
    "a.txt",
    "A.txt",
    "007",
    "_x",
    ".y",
    "a b+c%20.gz",
    "d/e=f:g*",
    "ünï.txt",
    "",
]
_NUMBERS = "|+7|007|7.|.5|4e1|40.9999999|-3|0| 12\t|\x0b9|\x019|1e39|1e999|NaN|Infinity|0x10|1f|1d"
_NUMBERS = [
    *_NUMBERS.split("|"),
    "１２",
    "\xa05",
    "1_0",
    '"3"',
    ".",
    "+",
    "1e",
    "2147483648",
    "null",
]
_WORDS = [
    *(
        "va",
        "va",
        "va",
        "Va",
        "VA",
        "zha",
        "zha,",
        "a,b",
        ",",
        "(x,1)",
        "k:2",
        "null",
        "",
        "",
        "7",
    ),
    *(
        "é",
        "e\u0301",
        "ΟΔΟΣ",
        "οδος",
        "İz",
        "ß",
        "ぬヌ",
        "～",
        "🧭",
        "a\tb",
        "a\xa0b",
        "\u2028",
    ),
    *("\x01", '"', "\\", "\ufeffva"),
]


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    points = _generate_points(rng)
    rows_by_table = {
        "points": [
            (x, y, _maybe_null(rng, _random_timestamp(rng)), _random_timestamp(rng))
            for x, y in points
        ],
        "transaction_records": _generate_transaction_records(rng),
        "point_lines": _assign_lines_to_files(rng, _generate_point_lines(rng, points)),
        "transaction_lines": _assign_lines_to_files(
            rng, _generate_transaction_lines(rng)
        ),
        "text_lines": [
            *_assign_lines_to_files(rng, _generate_text_lines(rng)),
            (-1, "blank.txt", "   "),
        ],
        "documents": [
            (
                i,
                _maybe_null(rng, "\r\n".join(_random_sentence(rng) for _ in range(4))),
                lang,
            )
            for i, lang in enumerate(["en", "EN", "", None] * 10)
        ],
    }
    return _write(output_dir, rows_by_table)


def write_empty_tables(output_dir):
    return _write(output_dir, dict.fromkeys(_SCHEMAS, ()))


def _write(output_dir, rows_by_table):
    for name, fields in _SCHEMAS.items():
        records = [dict(zip(fields, row, strict=True)) for row in rows_by_table[name]]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _maybe_null(rng, value):
    return None if rng.random() < 0.08 else value


def _random_timestamp(rng):
    """Return a timestamp from a set of dates that includes a DST transition and a one-week gap."""
    day = datetime(2025, 3, 3) + timedelta(
        days=rng.choice([0, 1, 2, 6, 7, 8, 21, 22, 34])
    )
    return day + rng.choice(
        [timedelta(0), timedelta(hours=2.5), timedelta(1, microseconds=-1)]
    )


def _generate_points(rng):
    """Generate corner and edge clusters, collinear points, a hotspot and invalid coordinates."""
    clustered_points = [
        (x + rng.randint(-25, 25) + rng.choice([0, 0.5]), y + rng.randint(-25, 25))
        for x, y in product([1, 5000, 10_000], [1, 9000, 10_000])
        for _ in range(150)
    ]
    collinear_points = [(2000 + 3 * i, 3000 + 4 * i) for i in range(120)] * 2
    invalid_coords = [None, nan, inf, -inf, 0, 0.5, -7, 10_001, 3e9]
    invalid_points = [
        point for value in invalid_coords for point in ((value, 5), (5, value))
    ]
    return [
        *clustered_points,
        *collinear_points,
        *[(5003, 9002)] * 700,
        (10_000.5, 10_000.5),
        (7777, 7777),
        *invalid_points,
    ]


def _generate_point_lines(rng, points):
    formats = ["{},{}", "({},{})", "({}, {})", "(({}),{},extra", "{},{},"]
    formatted_lines = [rng.choice(formats).format(x, y) for x, y in points]
    edge_cases = [
        line for number in _NUMBERS for line in (f"{number},9", f"9,{number}")
    ]
    return [
        "\ufeff1,1",
        *formatted_lines,
        *edge_cases,
        "",
        "  ",
        "()",
        "5",
        "x,y",
        "1;2",
        "1(2),3)4",
        "9" * 5000,
    ]


def _generate_transaction_records(rng):
    totals = [200, 600, 199.99, 600.01, 0.0, -0.0, -5, 1e12, nan, inf, -inf]
    rows = [
        (
            _maybe_null(rng, rng.randrange(400) + 2**40),
            _maybe_null(rng, rng.choice([-1, rng.randrange(40), rng.randrange(160)])),
            _maybe_null(
                rng, rng.choice([rng.choice(totals), rng.randrange(90_000) / 100])
            ),
            _maybe_null(rng, rng.choice([1, 1, 2, 3, 4, 0, -1, 2**31 - 1])),
            _maybe_null(rng, _random_sentence(rng)),
            _maybe_null(rng, _random_timestamp(rng)),
            _random_timestamp(rng),
        )
        for _ in range(1200)
    ]
    redelivered_rows = [
        (*row[:5], _random_timestamp(rng), _random_timestamp(rng)) for row in rows[:100]
    ]
    equal_totals = [
        (1, 1, total, 1, "", None, _random_timestamp(rng))
        for total in (0.0, -0.0, nan, inf, None)
    ]
    return [*rows, *rows[:50], *redelivered_rows, *equal_totals]


def _generate_transaction_lines(rng):
    customers = ["", " 1", "1", "01", "null", "[7]", "guest", *map(str, range(2, 30))]
    totals = [
        "200",
        "200.00",
        "600",
        "600.5",
        "1000.0",
        "99.5",
        "7.25e2",
        " 250 ",
        "\x01700",
    ]
    lines = [
        f"{i % 90},{rng.choice(customers)},{rng.choice(rng.choice([totals, totals, _NUMBERS]))},"
        f"{rng.choice(rng.choice([['1', '2', '02'], _NUMBERS]))},{_random_sentence(rng)}"
        for i in range(600)
    ]
    return [
        *lines,
        "",
        "1,1,10,2",
        "1,x,900,2,",
        "1,y,900,2,,z",
        ",,,,",
        "1,z,n/a,only,d",
        "a;b",
    ]


def _generate_text_lines(rng):
    edge_cases = [
        "\ufeffva",
        "",
        " ",
        ",",
        " , ",
        "  va",
        "va  ",
        " ".join(["va", "zha"] * 3000),
    ]
    return [*edge_cases, *(_random_sentence(rng) for _ in range(500))]


def _random_sentence(rng):
    return " ".join(rng.choices(_WORDS, k=rng.randrange(7)))


def _assign_lines_to_files(rng, lines):
    return [
        (2**33 + 3 * i, rng.choice(_FILE_NAMES), line) for i, line in enumerate(lines)
    ]
