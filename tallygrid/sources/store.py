"""Parquet tables that jobs can update safely without a table format such as Delta or Iceberg.

Writes are atomic, and labelled writes are idempotent: a committed label is not applied again.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygrid.sources import filesystem
from tallygrid.sources.commits import RETENTION_SECONDS, CommitLog, Part


class MergeTable:
    """A table that applies each labelled batch of changes exactly once.

    ``combine`` merges stored rows with changes, for example by summing per key. Applying it
    incrementally must give the same result as applying it to all rows at once. Without it,
    the changes are appended. ``schema`` may be ``None`` for an existing table.

    A merge writes only its changes. Every ``fan_in`` batches are compacted into one part, every
    ``fan_in`` of those into a larger one, and so on up to ``sealed_bytes``, so reads open few
    directories. Changes are compacted into a new snapshot only once their total size reaches that
    of the previous snapshot. Without ``combine``, merges never create a snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        fan_in: int = 8,
        sealed_bytes: int = 8 << 30,
        retention_seconds: float = RETENTION_SECONDS,
    ) -> None:
        if fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, got {fan_in}")
        self._spark = spark
        self._path = path
        self._log = CommitLog(spark, path, retention_seconds)
        if schema is None:
            schema = self._stored_schema()
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._schema = parsed_schema.toNullable()
        self._combine = combine
        self._fan_in = fan_in
        self._sealed_bytes = sealed_bytes

    def read(self) -> DataFrame:
        """Read the table as of the latest commit. Later writes do not affect the result."""
        parts = self._log.latest().parts
        skip_combine = not self._combine or all(part.is_snapshot for part in parts)
        return self._rows(parts) if skip_combine else self._combine(self._rows(parts))

    def merge(self, changes: DataFrame, label: str | int | None = None) -> bool:
        """Merge a batch of changes. Skip it and return False if ``label`` is already committed."""
        latest = self._log.latest()
        if label is not None and self._log.has(label, latest):
            return False
        retained_parts, df, level = list(latest.parts), changes.to(self._schema), 0
        while self._are_joinable(retained_parts[1 - self._fan_in :], level):
            del retained_parts[1 - self._fan_in :]
            level += 1
        excess_bytes = sum(
            -part.size if part.is_snapshot else part.size for part in latest.parts
        )
        is_snapshot = bool(self._combine and level and excess_bytes >= 0)
        if is_snapshot:
            retained_parts, df = [], self._combine(
                self._rows(latest.parts).unionByName(df)
            )
        elif level:
            df = self._rows(latest.parts[len(retained_parts) :]).unionByName(df)
        self._log.commit(
            latest,
            label,
            lambda name: [*retained_parts, self._write(df, name, level, is_snapshot)],
        )
        return True

    def replace(self, df: DataFrame, label: str | int | None = None) -> bool:
        """Overwrite the table. Skip it and return False if ``label`` is already committed."""
        latest = self._log.latest()
        if label is not None and self._log.has(label, latest):
            return False
        self._log.commit(
            latest, label, lambda name: [self._write(df, name, 0, is_snapshot=True)]
        )
        return True

    def _are_joinable(self, parts: Sequence[Part], level: int) -> bool:
        candidates = [
            p for p in parts if not p.is_snapshot and p.size < self._sealed_bytes
        ]
        return [part.merges for part in candidates] == [level] * (self._fan_in - 1)

    def _write(self, df: DataFrame, name: str, level: int, is_snapshot: bool) -> Part:
        part_path = f"{self._path}/{name}"
        df.to(self._schema).write.parquet(part_path)
        return Part(
            name, filesystem.size_in_bytes(self._spark, part_path), level, is_snapshot
        )

    def _stored_schema(self) -> StructType:
        parts = self._log.latest().parts
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self._path} yet")
        return self._spark.read.parquet(f"{self._path}/{parts[-1].path}").schema

    def _rows(self, parts: Sequence[Part]) -> DataFrame:
        part_paths = (f"{self._path}/{part.path}" for part in parts)
        return self._spark.read.schema(self._schema).parquet(*part_paths)


class PartitionedTable:
    """A table partitioned by a date or integer column that supports partition overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        retention_seconds: float = RETENTION_SECONDS,
    ) -> None:
        self._spark = spark
        self._path = path
        self._log = CommitLog(spark, path, retention_seconds)
        self._schema = schema
        self._column = partition_col

    def read(self, values: Iterable | None = None) -> DataFrame:
        """Read the latest version of all partitions, or only those listed in ``values``."""
        parts = self._by_name(self._log.latest().parts)
        names = parts.keys() if values is None else parts.keys() & self._names(values)
        reader = self._spark.read.schema(self._schema)
        if names:
            reader = reader.option("basePath", self._path)
        return reader.parquet(*(f"{self._path}/{parts[n].path}" for n in names)).drop(
            "commit"
        )

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._log.has(label, self._log.latest())

    def replace(
        self, df: DataFrame, values: Iterable = (), label: str | None = None
    ) -> None:
        """Atomically overwrite the partitions present in ``df`` or listed in ``values``."""
        latest = self._log.latest()
        to_clear = self._names(values)
        parts = {
            n: part
            for n, part in self._by_name(latest.parts).items()
            if n not in to_clear
        }

        def write_partitions(commit_dir: str) -> Iterable[Part]:
            df.write.partitionBy(self._column).parquet(f"{self._path}/{commit_dir}")
            for name in filesystem.list_names(
                self._spark, f"{self._path}/{commit_dir}"
            ):
                if name.startswith(f"{self._column}="):
                    parts[name] = Part(f"{commit_dir}/{name}")
            return parts.values()

        self._log.commit(latest, label, write_partitions)

    def _names(self, values: Iterable) -> set[str]:
        return {f"{self._column}={value}" for value in values}

    def _by_name(self, parts: Iterable[Part]) -> dict[str, Part]:
        parts_by_name = {part.path.rpartition("/")[2]: part for part in parts}
        if not all(name.startswith(f"{self._column}=") for name in parts_by_name):
            raise ValueError(f"{self._path} is not divided by {self._column}")
        return parts_by_name
