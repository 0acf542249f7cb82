"""Read unquoted CSV files, detecting each file's layout from its header.

Spark's CSV source applies one schema to all files by position and does not expose line numbers.
These files are therefore read as text, which still splits a large file across many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    first,
    get,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
    zip_with,
)

from wickmill.functions.numeric import all_of
from wickmill.functions.parsing import parse, has_value
from wickmill.sources.landing import relative_landing_path
from wickmill.sources.layouts import CsvSourceSpec

QUARANTINE_SCHEMA = "path string, line_no int, line string, reason string"
_BOM_LENGTH_BYTES = 3


def scan_lines(
    spark: SparkSession,
    landing_dir: str,
    spec: CsvSourceSpec,
    wanted: Column | str = "true",
) -> DataFrame:
    """Read each ``line`` of the source's files, along with its position.

    ``wanted`` is a filter on the files' ``_metadata``. ``place`` numbers the lines within a file's
    ``block`` consecutively. The scan yields lines in order, including when a task is retried.
    """
    text_df = spark.read.text(
        f"{landing_dir}/{spec.folder}",
        lineSep="\n",
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    return text_df.where(wanted).select(
        relative_landing_path(spark, landing_dir).alias("path"),
        col("_metadata.file_size").alias("file_bytes"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        octet_length("value").alias("bytes"),
        _strip_carriage_return("value").alias("line"),
    )


def parse_lines(lines: DataFrame, spec: CsvSourceSpec) -> DataFrame:
    """Parse the materialized output of :func:`scan_lines` with :func:`parse_typed_rows`."""
    return parse_typed_rows(_with_file_metadata(lines, spec), spec)


def split_file_lines(files: DataFrame, spec: CsvSourceSpec) -> DataFrame:
    """Split rows of ``path`` and ``content`` into lines for :func:`parse_typed_rows`.

    Requires no shuffle. Blank files and files whose path does not match the spec are dropped.
    Other columns are preserved.
    """
    chunk_cols = {"header": substring_index("content", "\n", 1), "lines_before": lit(0)}
    return split_chunk_lines(
        files.where(col("content").rlike(r"[^\r\n]")).withColumns(chunk_cols), spec
    )


def split_chunk_lines(chunks: DataFrame, spec: CsvSourceSpec) -> DataFrame:
    """Like :func:`split_file_lines`, for chunks with a ``header`` and a ``lines_before`` offset."""
    line_no = col("lines_before") + col("line_no") + 1
    return (
        _with_filename_columns(chunks, spec)
        .withColumn("layout", _get_layout_index(_strip_carriage_return("header"), spec))
        .select("*", posexplode(split("content", "\n")).alias("line_no", "line"))
        .withColumns({"line_no": line_no, "line": _strip_carriage_return("line")})
        .drop("content", "header", "lines_before")
    )


def parse_typed_rows(
    lines: DataFrame, spec: CsvSourceSpec, *extra_cols: str
) -> DataFrame:
    """Parse each data ``line`` into a typed row, using its ``line_no`` and its file's ``layout``.

    Malformed lines get a rejection ``reason`` and keep their raw text in ``line``; both are null
    for valid rows. A file with an unknown header yields one rejected row, for its first line.
    """
    line = col("line")
    is_header = col("line_no") == 1
    layout = col("layout")
    line_filter = when(layout.isNull(), is_header).otherwise(~is_header & (line != ""))
    field_counts = lit([header.count(",") + 1 for header in spec.layouts])
    reason = when(layout.isNull(), "unknown header")
    reason = reason.when(
        size("fields") != get(field_counts, layout), "wrong field count"
    )
    parsed_cols = {}
    for index, (name, data_type) in enumerate(spec.types.items()):
        text = get("texts", index)
        text = spec.tidy[name](text) if name in spec.tidy else text
        parsed_cols[name] = parse(text, data_type)
        if data_type != "string":
            parse_failed = col(name).isNull() & has_value(text, data_type)
            reason = reason.when(parse_failed, f"bad value for {name}")

    columns = [
        "path",
        "line_no",
        *spec.from_name,
        *spec.types,
        *spec.partitions,
        "reason",
        "line",
    ]
    return (
        lines.where(line_filter)
        .withColumn("fields", split(line, ","))
        .withColumn("texts", _align_fields_to_schema(spec))
        .withColumns(parsed_cols)
        .withColumn("reason", reason)
        .withColumns(
            {name: rule.compute(col("ts")) for name, rule in spec.partitions.items()}
        )
        .withColumn("line", when(col("reason").isNotNull(), line))
        .select(*columns, *extra_cols)
    )


def _with_file_metadata(lines: DataFrame, spec: CsvSourceSpec) -> DataFrame:
    """Add ``line_no``, ``layout`` and filename columns, and drop blank or non-matching files.

    The line number is the position within the block plus the line count of all preceding blocks.
    """
    running_window = Window.partitionBy("path").orderBy("block")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The text reader strips a byte-order mark (BOM), so detect it from bytes no line accounts for.
    skipped_bytes = col("file_bytes") - F.sum("bytes").over(file_window)
    has_bom = skipped_bytes.between(_BOM_LENGTH_BYTES - 1, _BOM_LENGTH_BYTES)
    header = when(~has_bom, first("first_line").over(running_window))
    blocks = (
        lines.groupBy("path", "file_bytes", "block")
        .agg(
            count("*").alias("size"),
            F.sum(col("bytes") + 1).alias("bytes"),
            F.max("place").alias("last_place"),
            min_by("line", "place").alias("first_line"),
            bool_or(col("line") != "").alias("has_text"),
        )
        .select(
            "path",
            "block",
            (F.sum("size").over(running_window) - col("last_place")).alias("shift"),
            _get_layout_index(header, spec).alias("layout"),
            F.max("has_text").over(file_window).alias("has_text"),
        )
    )
    blocks = _with_filename_columns(blocks.where("has_text"), spec)
    line_no = (col("place") + col("shift")).cast("int")
    return lines.join(blocks, ["path", "block"]).withColumn("line_no", line_no)


def _with_filename_columns(files: DataFrame, spec: CsvSourceSpec) -> DataFrame:
    """Add the columns derived from the filename, and drop files that do not match the spec."""
    name_part = regexp_extract("path", spec.path_pattern(), 1)
    columns = {name: rule.compute(name_part) for name, rule in spec.from_name.items()}
    return files.withColumns(columns).where(
        all_of(
            [col("path").rlike(spec.path_pattern()), *map(isnotnull, spec.from_name)]
        )
    )


def _get_layout_index(header: Column, spec: CsvSourceSpec) -> Column:
    position = array_position(lit(list(spec.layouts)), header)
    return (nullif(position, lit(0)) - 1).cast("int")


def _strip_carriage_return(line: Column | str) -> Column:
    return regexp_replace(line, r"\r\z", "")


def _align_fields_to_schema(spec: CsvSourceSpec) -> Column:
    """Reorder a line's fields from its layout to the table's column order; null where empty."""
    field_indexes = [
        [columns.index(name) if name in columns else -1 for name in spec.types]
        for columns in spec.layouts.values()
    ]
    defaults = lit([spec.absent.get(name, "") for name in spec.types])

    def get_field(index: Column, default: Column) -> Column:
        return nullif(coalesce(get("fields", index), default), lit(""))

    return zip_with(get(lit(field_indexes), "layout"), defaults, get_field)
