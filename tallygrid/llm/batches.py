"""Utilities for running vectorised code on bounded-size batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrid.plans.scratch import create_scratch_folder
from tallygrid.sources import filesystem

# The columns of an output batch, each an Arrow array, a NumPy array or a list.
Columns = Sequence[pa.Array | np.ndarray | Sequence]

CHUNK_BYTES = 1 << 20

_contexts_with_library = WeakSet()


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(
        F.coalesce(F.col(col_name).cast("string"), F.lit(""))
    ).alias(col_name)


def document_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs_df.select(F.col("doc_id").cast("long"), text_or_empty())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches to produce rows matching ``schema``."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_nonempty_batches(batches)):
            arrays = [
                _as_arrow(c, field.type)
                for c, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # Python workers are reused across tasks, so release freed buffers before going idle.
        release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def map_column(
    df: DataFrame, col_name: str, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace a non-null string or array column with the columns that ``func`` computes from it.

    ``func`` receives chunks of about 1 MB and must return one row per input value. Values are
    never split across chunks.
    """
    passthrough_fields = [field for field in df.schema if field.name != col_name]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks(batches, col_name):
            yield [
                *(chunk[field.name] for field in passthrough_fields),
                *func(chunk[col_name]),
            ]

    return map_batches(
        df,
        process_partition,
        StructType([*passthrough_fields, *StructType.fromDDL(schema)]),
    )


def chunks(
    batches: Iterable[pa.RecordBatch], col_name: str, chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks at row boundaries.

    Each chunk holds about ``chunk_size`` bytes or list elements in the ``col_name`` column.
    """
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[col_name].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_func(batch[col_name]).to_numpy())[:-1]
        for start, stop in iter_run_bounds(offsets // chunk_size):
            yield batch.slice(start, stop - start)


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting one row at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def iter_run_bounds(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, stop)`` indices of each run of rows with equal keys."""
    starts = find_run_starts(*keys).tolist()
    return zip(starts, [*starts[1:], len(keys[0])])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: 0 followed by the cumulative sums."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert segment lengths to each element's segment index and position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``values``, split at ``offsets`` (elements, not bytes)."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def release_freed_memory() -> None:
    """Release unused memory held by Arrow's allocator and the system allocator that NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    archive = io.BytesIO()
    # A package that is not a directory was imported from an archive shipped with the application.
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-modules.zip"
        filesystem.write_bytes(spark, path, archive.getvalue())
        sc.addPyFile(path)
    _contexts_with_library.add(sc)


def _iter_nonempty_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches, releasing unused memory after each large batch is processed."""
    for batch in batches:
        if batch.num_rows:
            yield batch
        if batch.nbytes >= CHUNK_BYTES:
            release_freed_memory()


def _as_arrow(
    column: pa.Array | np.ndarray | Sequence, data_type: pa.DataType
) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )
