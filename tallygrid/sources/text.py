"""Read and write text files as DataFrames with one row per line."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.functions.partitions import position_in_partition
from tallygrid.sources import filesystem

_BYTE_ORDER_MARK = "\ufeff"
# A Unicode noncharacter, reserved for internal use by applications.
_ESCAPE_SENTINEL = "\ufdd0"
_GLOB_CHARACTERS = r"[\\*?\[\]{}]"


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files into ``line`` and ``file_name`` columns, including blank lines.

    Lines may end in LF, CR or CRLF, and a byte order mark (BOM) at the start of a file is
    stripped. Warns if the directory contains hidden files (see :func:`list_hidden_files`).
    """
    if isinstance(path, str) and (hidden := list_hidden_files(spark, path)):
        warnings.warn(
            f"{len(hidden)} files in {path} are not read, e.g. {hidden[0]}",
            stacklevel=2,
        )
    # The file name is percent-encoded, but a plus sign is literal and must not decode to a space.
    encoded = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    file_name = F.when(encoded.contains("%"), decoded).otherwise(encoded)
    return (
        spark.read.schema("line STRING")
        .text(path)
        .select("line", file_name.alias("file_name"))
    )


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the files that Spark skips because their names start with ``_`` or ``.``.

    Excludes the ``_SUCCESS`` markers and checksum files that Spark itself writes.
    """
    names = filesystem.matching_files(spark, f"{folder}/[_.]*")
    return [name for name in names if name != "_SUCCESS" and not name.endswith(".crc")]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each ``file_name`` and glob-escaped ``path`` for :func:`read_lines`. Opens no files."""
    escaped_path = F.regexp_replace("path", _GLOB_CHARACTERS, r"\\$0").alias("path")
    files = spark.read.format("binaryFile").load(folder)
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"), escaped_path
    )


def file_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name`` and ``byte_count`` for each readable file, without opening it."""
    file_name = F.substring_index("path", "/", -1).alias("file_name")
    files = spark.read.format("binaryFile").load(folder)
    return files.select(file_name, F.col("length").alias("byte_count"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new directory of text files that round-trip exactly."""
    line = F.col("line")
    # Readers strip one BOM from the start of a file, so add another if the first line has one.
    needs_bom = (position_in_partition() == 0) & line.startswith(_BYTE_ORDER_MARK)
    escaped_line = F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    lines.select(escaped_line).write.option("maxRecordsPerFile", 0).text(path)


def write_files(lines: DataFrame, path: str) -> None:
    """Write lines as text partitioned by file name, to be read with :func:`read_files`.

    Each task writes its own rows without a shuffle, so a large file does not cause skew. File
    names are Base64-encoded because Spark treats some directory names specially. Any line may
    start a part file, so a leading BOM is escaped to prevent readers from stripping it.
    """
    line = F.col("line")
    needs_escape = line.startswith(_BYTE_ORDER_MARK) | line.startswith(_ESCAPE_SENTINEL)
    escaped_line = F.when(
        needs_escape, F.concat(F.lit(_ESCAPE_SENTINEL), line)
    ).otherwise(line)
    encoded_name = F.translate(
        F.base64(F.col("file_name").cast("binary")), "+/=\r\n", "-_"
    )
    df = lines.select(escaped_line, F.concat(F.lit("n"), encoded_name).alias("file"))
    df.write.partitionBy("file").text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read back the exact ``line`` and ``file_name`` rows passed to :func:`write_files`."""
    if not filesystem.glob_exists(spark, f"{path}/file=*"):
        return read_lines(spark, path)
    line = F.col("line")
    encoded_name = F.translate(F.substr("file", F.lit(2)), "-_", "+/")
    unescaped = F.when(
        line.startswith(_ESCAPE_SENTINEL), F.substr(line, F.lit(2))
    ).otherwise(line)
    df = spark.read.schema("line STRING, file STRING").text(path)
    return df.select(
        unescaped.alias("line"),
        F.unbase64(encoded_name).cast("string").alias("file_name"),
    )
