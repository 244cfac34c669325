import re
from fractions import Fraction
from itertools import product
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tallygrid.functions.numbers import (
    finite_or_null,
    format_fraction,
    parse_decimal,
    parse_int,
)
from tallygrid.functions.words import (
    lower_case,
    split_spellings,
    split_tokens,
    split_words,
    strip_padding,
)


def apply_column_function(spark, function, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_maps(spark, function, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases), strict=True))
        == cases
    )


def test_parse_decimal_accepts_valid_formats(spark):
    cases = {
        "+7": 7,
        "007": 7,
        "7.": 7,
        ".5": 0.5,
        "-7.25e2": -725,
        " 3\t": 3,
        "1e-999": 0,
    }
    assert_maps(spark, parse_decimal, cases)


def test_parse_decimal_returns_null_for_invalid_input(spark):
    texts = [
        "",
        ".",
        "+",
        "1e",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        "1f",
        "0x1p3",
        "１",
        "\xa01",
    ]
    assert_maps(spark, parse_decimal, dict.fromkeys([*texts, "1 2", None]))


def test_numeric_parsers_match_python_on_all_short_strings(spark):
    texts = ["".join(chars) for n in range(6) for chars in product("+-.e09 ", repeat=n)]

    def parse_or_none(convert, text):
        try:
            number = convert(text)
        except ValueError:
            return None
        return number if abs(number) < inf else None

    assert apply_column_function(spark, parse_decimal, texts) == [
        parse_or_none(float, text) for text in texts
    ]
    assert apply_column_function(spark, parse_int, texts) == [
        parse_or_none(int, text) for text in texts
    ]


def test_parse_decimal_rounds_to_float32_and_returns_null_on_overflow(spark):
    cases = {"40.9999999": 41.0, "1e39": None, "-1e39": None}
    assert_maps(spark, lambda text: parse_decimal(text, "float"), cases)


def test_parse_int_accepts_only_32_bit_integers(spark):
    cases = {
        "02": 2,
        "+2": 2,
        " -2147483648 ": -(2**31),
        "2147483648": None,
        "2.5": None,
        "": None,
    }
    assert_maps(spark, parse_int, cases)


def test_non_finite_values_become_null(spark):
    values = [1.5, nan, inf, -inf, None]
    assert apply_column_function(spark, finite_or_null, values, "DOUBLE") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_format_fraction_truncates_exactly(spark):
    fractions = [
        *product(range(40), range(1, 30)),
        (29, 100),
        (8 * 10**13, 3),
        (1, 10**13),
    ]
    df = spark.createDataFrame(fractions, "n BIGINT, d BIGINT")
    for n, d, text in df.withColumn("text", format_fraction(df.n, df.d, 4)).collect():
        assert re.fullmatch(r"\d+\.\d{4}", text)
        assert 0 <= Fraction(n, d) - Fraction(text) < Fraction(1, 10_000)


@pytest.mark.parametrize("delimiters", [" ", " ,", ".", "\\|", "]^"])
def test_tokenizers_match_regex_split_on_all_short_lines(spark, delimiters):
    lines = [
        "".join(chars)
        for n in range(6)
        for chars in product("a\t" + delimiters, repeat=n)
    ]
    split_lines = [
        re.split("|".join(map(re.escape, delimiters)), line) for line in lines
    ]

    def drop_trailing_empty(parts):
        return drop_trailing_empty(parts[:-1]) if parts[-1:] == [""] else parts

    tokens = [
        parts if parts == [""] else drop_trailing_empty(parts) for parts in split_lines
    ]
    words = [[part for part in parts if part] for parts in split_lines]
    assert (
        apply_column_function(spark, lambda line: split_tokens(line, delimiters), lines)
        == tokens
    )
    assert (
        apply_column_function(spark, lambda line: split_words(line, delimiters), lines)
        == words
    )


def test_strip_padding_trims_control_characters_but_not_non_breaking_spaces(spark):
    assert_maps(
        spark, strip_padding, {"\x00\t a b\x1f ": "a b", "\xa0a": "\xa0a", " ": ""}
    )


def test_split_spellings_extracts_runs_of_letters_marks_and_digits(spark):
    cases = {"It's e\u0301té_42🧭ぬ": ["It", "s", "e\u0301té", "42", "ぬ"], "½ — ": []}
    assert_maps(spark, split_spellings, cases)


def test_lower_case_uses_default_unicode_case_mapping(spark):
    assert_maps(
        spark,
        lower_case,
        {w: w.lower() for w in ["TITLE", "İI", "ΟΔΟΣ", "Σ", "ẞ", "ǅ"]},
    )
