"""Utilities for raw files in a landing folder, or archived as rows of ``path`` and ``content``.

On disk, filename characters that are unsafe for Spark or the file system are percent-encoded.
"""

import posixpath
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    left,
    length,
    lit,
    md5,
    octet_length,
    replace,
    size,
    split,
    substr,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)

from wickmill.functions.parsing import is_json
from wickmill.sources.folders import HadoopPath

# Matches Spark's glob, scheme and escape characters, control characters, and hidden-file prefixes.
_UNSAFE_NAME_PATTERN = re.compile(r"[%:*?\[\]{}\\\x00-\x1f\x7f]|(?<=/)[._]")
# Spark escapes percent signs in partition names again, and the result must fit in 255 bytes.
_MAX_ENCODED_NAME_LENGTH = 128


def relative_landing_path(spark: SparkSession, landing_dir: str) -> Column:
    """Return each row's source file path relative to ``landing_dir``, for use in a file scan."""
    root = HadoopPath(spark, landing_dir).qualified().rstrip("/")
    relative_path = substr(
        _percent_decode(col("_metadata.file_path")), lit(len(root) + 2)
    )
    return coalesce(_percent_decode(relative_path), relative_path)


def read_files(
    spark: SparkSession,
    landing_dir: str,
    subfolder: str = "",
    name_glob: str = "*",
    wanted: Column | str = "true",
) -> DataFrame:
    """Recursively read the ``path`` and ``content`` of non-empty files matching ``name_glob``.

    ``wanted`` is a filter on the files' ``_metadata``.
    """
    files = spark.read.text(
        f"{landing_dir}/{subfolder}",
        wholetext=True,
        pathGlobFilter=name_glob,
        recursiveFileLookup=True,
    ).where(wanted)
    return files.select(
        relative_landing_path(spark, landing_dir).alias("path"),
        col("value").alias("content"),
    )


def encode_partition_value(col_name: str) -> Column:
    """URL-encode a column as a partition value, truncating long values and appending a hash."""
    encoded = url_encode(col_name)
    truncated = concat(left(encoded, lit(_MAX_ENCODED_NAME_LENGTH - 32)), md5(col_name))
    return when(length(encoded) < _MAX_ENCODED_NAME_LENGTH, encoded).otherwise(
        truncated
    )


def get_executor_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path, for use on executors."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def restore_files(archive: DataFrame, landing_dir: str, subfolder: str) -> None:
    """Restore one subfolder's archived files to ``landing_dir``, writing from the executors."""
    spark = archive.sparkSession
    HadoopPath(spark, f"{landing_dir}/{subfolder}").create()
    root = HadoopPath(spark, landing_dir).qualified()
    # Under a plain C locale, Java cannot open a local file whose name is not ASCII.
    ascii_only = spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = get_executor_file_system(root)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                target = f"{base_path}/{_encode_path(path, ascii_only)}"
                file_system.create_dir(posixpath.dirname(target))
                with file_system.open_output_stream(target, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    path = col("path")
    files = archive.where(path.startswith(f"{subfolder}/") & ~path.endswith("/"))
    files.select("path", "content").mapInArrow(write_files, "path string").count()


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's ``folder`` and ``state``, plus the ``header`` and line counts for CSVs."""
    path, lines = col("path"), col("lines")
    is_csv_file = path.endswith(".csv")
    is_json_file = path.endswith(".json")

    def count_commas(line: Column) -> Column:
        return octet_length(line) - octet_length(replace(line, lit(",")))

    data_lines = F.filter(lines, lambda line, index: (index > 0) & (line != ""))
    ragged_lines = F.filter(
        data_lines, lambda line: count_commas(line) != count_commas(lines[0])
    )
    state = (
        when(~is_csv_file & ~is_json_file, "foreign")
        .when(forall(lines, lambda line: line == ""), "blank")
        .when(is_json_file, when(is_json(col("content")), "ok").otherwise("broken"))
        .when(col("data_lines") == 0, "header_only")
        .when(col("ragged_lines") > 0, "ragged")
        .otherwise("ok")
    )
    audit_cols = {
        "folder": substring_index(path, "/", 1),
        "header": when(is_csv_file & (lines[0] != ""), lines[0]),
        "data_lines": when(is_csv_file, size(data_lines)).cast("bigint"),
        "ragged_lines": when(is_csv_file, size(ragged_lines)).cast("bigint"),
    }
    split_df = files.withColumn("lines", split("content", r"\r?\n"))
    return split_df.withColumns(audit_cols).select(
        "path", *audit_cols, state.alias("state")
    )


def _percent_decode(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def _encode_path(path: str, ascii_only: bool) -> str:
    """Percent-encode the unsafe characters in a path.

    Encoding a leading dot or underscore keeps the file visible to Spark and prevents path
    traversal through ``..``.
    """
    encoded = _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", path)
    return quote(encoded, safe="/%") if ascii_only else encoded
