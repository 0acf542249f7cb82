"""Incrementally ingest growing order and prediction logs, loading each complete line once.

Only a small state is stored per file: a byte offset, digests, a line count and the header.
Only content after the offset is parsed. A version that does not start with the previously read
content is treated as a rotated or rewritten log and starts the file's next generation.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lag,
    lead,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    sha2,
    struct,
    substr,
    substring_index,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wickmill.functions.numeric import any_of, to_indicator, is_true
from wickmill.sources import tailing
from wickmill.sources.csv_files import split_chunk_lines, parse_typed_rows
from wickmill.sources.folders import HadoopPath
from wickmill.sources.layouts import PREDICTION_FILES, TRADE_LOG_FILES, CsvSourceSpec
from wickmill.sources.ledger import FileLedger
from wickmill.sources.scratch import materialized
from wickmill.sources.stores import AppendLog, KeyedTable
from wickmill.sources.tailing import FILE_STATE_SCHEMA, TailConfig
from wickmill.streaming.sinks import start_foreach_batch, with_materialized_batch

LOG_SOURCE_SPECS = (TRADE_LOG_FILES, PREDICTION_FILES)

_LINE_KEY_COLUMNS = ["path", "generation", "line_no", "version_id"]
_VALUE_TYPES = {"account": "string", **PREDICTION_FILES.types, **TRADE_LOG_FILES.types}
_PROGRESS_SCHEMA = (
    f"path string, generation int, version_id bigint, {FILE_STATE_SCHEMA}"
)
_INCREMENTS_SCHEMA = ", ".join(
    [
        f"{_PROGRESS_SCHEMA}, line_no bigint, line string, reason string",
        *(f"{name} {data_type}" for name, data_type in _VALUE_TYPES.items()),
        "part string",
    ]
)


def read_loaded_lines(
    spark: SparkSession, output: str, *specs: CsvSourceSpec
) -> DataFrame:
    """Read parsed lines of the given ``LOG_SOURCE_SPECS``, with the version that completed each."""
    columns = [
        name
        for name in _VALUE_TYPES
        if any(name in {*s.from_name, *s.types} for s in specs)
    ]
    rows = _get_increments_log(spark, output).read()
    return rows.where(col("part").isin([spec.folder for spec in specs])).select(
        *_LINE_KEY_COLUMNS, *columns
    )


def read_rejected_lines(spark: SparkSession, output: str) -> DataFrame:
    """Each bad line and unknown header once, with its ``reason``."""
    rows = _get_increments_log(spark, output).read().where("part = 'quarantine'")
    return rows.select(*_LINE_KEY_COLUMNS, "line", "reason")


def follow_log_versions(
    versions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Load new lines from a stream of file versions (``version_id``, ``path``, ``content``).

    A line is loaded only once it ends in a newline. Stale and duplicate versions are ignored.
    """
    batch_handler = with_materialized_batch(
        versions.sparkSession, partial(_load_versions, output=output)
    )
    return start_foreach_batch(
        _truncate_to_complete_lines(versions),
        f"{output}/growing_logs",
        batch_handler,
        every,
    )


def tail_log_folder(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    tail_config: TailConfig = TailConfig(),
) -> DataFrame:
    """Load lines appended to the logs in ``landing_dir`` since the last call; return all lines.

    Unchanged files are not opened, and changed files are read in blocks from their stored offsets.
    Do not use the same output directory for this function and :func:`follow_log_versions`.
    """
    progress_table = _get_progress_table(spark, output)
    if _get_increments_log(spark, output).has(progress_table.version() + 1):
        _update_progress(spark, output, progress_table.version() + 1)
    for spec in LOG_SOURCE_SPECS:
        if HadoopPath(spark, f"{landing_dir}/{spec.folder}").exists():
            ledger_dir = f"{output}/growing_logs/{spec.folder}"
            ledger = FileLedger(spark, landing_dir, spec.folder, ledger_dir, "*.csv")
            changed_files = ledger.changes(with_vanished=True)
            if not changed_files.isEmpty():
                _load_tails(changed_files, spec, output, tail_config)
                ledger.record(changed_files)
    return read_loaded_lines(spark, output, *LOG_SOURCE_SPECS)


def _get_increments_log(spark: SparkSession, output: str) -> AppendLog:
    """Return the log that commits each batch's lines and file progress atomically."""
    return AppendLog(
        spark, f"{output}/growing_logs/increments", _INCREMENTS_SCHEMA, ["part"]
    )


def _get_progress_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/growing_logs/progress", _PROGRESS_SCHEMA, ["path"]
    )


def _update_progress(spark: SparkSession, output: str, batch: int) -> None:
    file_states = (
        _get_increments_log(spark, output).read(batch).where("part = 'progress'")
    )
    _get_progress_table(spark, output).upsert(file_states, batch)


def _publish(
    chunks: DataFrame,
    file_states: DataFrame,
    batch: int,
    output: str,
    *specs: CsvSourceSpec,
) -> None:
    """Parse new file chunks and commit their lines together with the updated ``file_states``."""
    dfs = [file_states.withColumn("part", lit("progress"))]
    for spec in specs:
        parsed_df = parse_typed_rows(
            split_chunk_lines(chunks, spec), spec, "generation", "version_id"
        )
        partition = when(isnull("reason"), spec.folder).otherwise("quarantine")
        dfs.append(parsed_df.withColumn("part", partition))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    _get_increments_log(rows.sparkSession, output).append(rows, batch)
    _update_progress(rows.sparkSession, output, batch)


def _load_tails(
    changed_files: DataFrame, spec: CsvSourceSpec, output: str, tail_config: TailConfig
) -> None:
    spark = changed_files.sparkSession
    progress_table = _get_progress_table(spark, output)
    batch = progress_table.version() + 1
    version_cols = {
        "generation": coalesce("generation", lit(0)) + to_indicator(~col("continues")),
        "version_id": lit(batch),
    }
    files = changed_files.join(progress_table.read(), "path", "left")
    with (
        materialized(
            tailing.find_resume_points(files, tail_config).withColumns(version_cols),
            spark,
        ) as resume_points,
        materialized(tailing.read_blocks(resume_points), spark) as blocks,
        materialized(
            tailing.update_file_states(resume_points, blocks), spark
        ) as file_states,
    ):
        _publish(
            tailing.with_line_offsets(blocks, file_states, *version_cols),
            file_states,
            batch,
            output,
            spec,
        )


def _truncate_to_complete_lines(versions: DataFrame) -> DataFrame:
    """Truncate each log's ``content`` after its last newline, as bytes, and add its file state."""
    content = col("content")
    complete_lines = left(
        content, length(content) - length(substring_index(content, "\n", -1))
    )
    # Count a blank file as zero lines to defer header validation until it has text.
    line_count = when(
        content.rlike(r"[^\r\n]"), regexp_count(content, lit(r"\n"))
    ).otherwise(0)
    file_state = {
        "size": octet_length(content).cast("bigint"),
        "lines": line_count.cast("bigint"),
        "header": substring_index(content, "\n", 1),
        "digests": array(sha2(content, 256)),
    }
    return (
        versions.where(
            any_of(col("path").rlike(spec.path_pattern()) for spec in LOG_SOURCE_SPECS)
        )
        .select("path", "version_id", complete_lines.alias("content"))
        .withColumns({**file_state, "content": content.cast("binary")})
    )


def _load_versions(texts: DataFrame, batch: int, output: str) -> None:
    """Load a micro-batch of file versions, windowing only over file state and never content."""
    spark = texts.sparkSession
    key_cols = ["path", "version_id"]
    stored_states = _get_progress_table(spark, output).lookup(texts, batch - 1)
    with (
        materialized(
            _get_previous_file_states(texts, stored_states), spark
        ) as previous_states,
        materialized(
            _extract_appended_content(
                texts.join(previous_states, key_cols)
            ).dropDuplicates(key_cols),
            spark,
        ) as appended_df,
    ):
        restart_count = F.sum(to_indicator(~col("continues"))).over(_version_window())
        file_states = appended_df.drop("content").withColumns(
            {
                "generation": (coalesce("generation", lit(0)) + restart_count).cast(
                    "int"
                ),
                "is_last": lead("version_id").over(_version_window()).isNull(),
            }
        )
        chunks = (
            appended_df.where("lines > lines_before")
            .select(*key_cols, "content")
            .join(file_states, key_cols)
        )
        _publish(chunks, file_states.where("is_last"), batch, output, *LOG_SOURCE_SPECS)


def _version_window() -> WindowSpec:
    return Window.partitionBy("path").orderBy("version_id")


def _get_previous_file_states(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Return the previous file state (``last``) and stored generation for each new version."""
    file_state = struct("size", "digests", "lines")
    stored_states = known.select(
        "path",
        "generation",
        col("version_id").alias("seen"),
        file_state.alias("stored"),
    )
    previous_state = coalesce(lag(file_state).over(_version_window()), "stored")
    return (
        texts.drop("content")
        .distinct()
        .join(stored_states, "path", "left")
        .where("seen IS NULL OR version_id > seen")
        .select("path", "version_id", "generation", previous_state.alias("last"))
    )


def _extract_appended_content(texts: DataFrame) -> DataFrame:
    """Trim ``content`` to the appended text where a version ``continues`` the previous one."""
    content = col("content")
    previous_state = col("last")
    previous_size = previous_state["size"].cast("int")
    is_continuation = is_true(
        sha2(substr(content, lit(1), previous_size), 256)
        == previous_state["digests"][0]
    )
    appended_content = when(
        col("lines_before") > 0, substr(content, previous_size + 1)
    ).otherwise(content)
    return (
        texts.withColumn("continues", is_continuation)
        .withColumn(
            "lines_before", when(col("continues"), previous_state["lines"]).otherwise(0)
        )
        .withColumn("content", appended_content.cast("string"))
        .drop("last")
    )
