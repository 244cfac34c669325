"""Helpers for building test inputs and comparing results."""

import math
import re
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa

from tallygrid.sources import filesystem
from tallygrid.sources.tables import SCHEMAS


def collect_sorted_rows(df):
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_executed_plan(df):
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    return re.split(
        r"^\+- == Initial Plan", explain_output.getvalue(), flags=re.MULTILINE
    )[0]


@contextmanager
def recorded_plans(spark):
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    yield plans
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        plans.append(store.execution(execution_id).get().physicalPlanDescription())


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def create_points_df(spark, points):
    return spark.createDataFrame(
        [(float(x), float(y)) for x, y in points], "x FLOAT, y FLOAT"
    )


def create_lines_df(spark, lines, file_name="a.txt"):
    rows = [(line_id, file_name, line) for line_id, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["text_lines"])


def write_text(path, lines, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def list_part_files(output_dir):
    return sorted(Path(output_dir).glob("part-*"))


def read_output_lines(output_dir):
    """Read all lines from a directory's part files, in file name order."""
    return [
        line
        for part in list_part_files(output_dir)
        for line in part.read_text().split("\n")[:-1]
    ]


@contextmanager
def crash_at_commit(commit_no, *, after=False):
    """Simulate a crash just before or after the n-th commit marker, with the data already written."""
    write_marker = filesystem.make_empty_file
    commit_counter = count(1)

    def write_marker_or_crash(spark, path):
        should_crash = next(commit_counter) == commit_no
        if after or not should_crash:
            write_marker(spark, path)
        if should_crash:
            raise InterruptedError("simulated crash")

    with patch.object(filesystem, "make_empty_file", write_marker_or_crash):
        yield


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as db:
        for table_path in Path(data_dir).glob("*.parquet"):
            db.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(db.sql(sql))


def fetch_sql_rows(data_dir, sql):
    return _to_sorted_tuples(run_sql(data_dir, sql))


def assert_matches_sql(df, data_dir, sql):
    """Assert that column names, types and rows match the SQL result.

    Floats are compared with a tolerance because summation order may differ.
    """
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table):
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _to_sorted_tuples(table):
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _is_close(a, b):
    both_float = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9) if both_float else a == b
