"""Parse the broker's JSON responses, given as rows of ``path`` and ``content``.

Fields are read as strings and cast individually, so a malformed value only nulls its own field.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    from_json,
    initcap,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    when,
)

from wickmill.functions.numeric import to_indicator, is_true
from wickmill.functions.parsing import (
    FILE_TIMESTAMP_PATTERN,
    is_json,
    parse,
    parse_stamp,
)
from wickmill.operators.ranking import with_prefix_sums
from wickmill.schemas import OPTION_FIELDS
from wickmill.sources.layouts import FILL_TYPES

OPTION_PAGES = "option_pages"
FILL_PAGES = "fill_pages"

_OPTION_PATH_PATTERN = (
    rf"\A{OPTION_PAGES}/([^/]+)/({FILE_TIMESTAMP_PATTERN})/([1-9]\d*)\.json\z"
)
_FILL_PATH_PATTERN = rf"\A{FILL_PAGES}/([^/]+)/({FILE_TIMESTAMP_PATTERN})\.json\z"
_OPTION_PAGE_SCHEMA = "option_contracts array<string>, next_page_token string"
_FILL_FIELDS = ("symbol", "qty", "side", "price", "transaction_time", "Date")
_RUN_KEY = ["underlying_symbol", "snapshot_ts"]


def option_pages(files: DataFrame) -> DataFrame:
    """Return one row per fetched page with ``elements`` and ``is_last``, or a failure ``reason``."""
    page_files = files.select(
        "path",
        "content",
        regexp_extract("path", _OPTION_PATH_PATTERN, 1).alias("underlying_symbol"),
        parse_stamp(regexp_extract("path", _OPTION_PATH_PATTERN, 2)).alias(
            "snapshot_ts"
        ),
        regexp_extract("path", _OPTION_PATH_PATTERN, 3).try_cast("int").alias("page"),
    ).dropna(subset=["snapshot_ts", "page"])
    return page_files.withColumn(
        "body", from_json("content", _OPTION_PAGE_SCHEMA)
    ).select(
        "path",
        *_RUN_KEY,
        "page",
        _parse_failure_reason("{", "object").alias("reason"),
        col("body.option_contracts").alias("elements"),
        (~is_true(col("body.next_page_token") != "")).alias("is_last"),
    )


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Select the per-page metadata required by :func:`resolve_page_order`."""
    return pages.select(
        *_RUN_KEY,
        "page",
        "is_last",
        isnull("reason").alias("readable"),
        coalesce(array_size("elements"), lit(0)).alias("size"),
    )


def resolve_page_order(page_metadata: DataFrame) -> DataFrame:
    """Return each page's accepted ``contracts`` count, offset (``before``) and ``ends_run`` flag.

    A run is read from page 1 up to its last page, stopping early at a missing or unreadable one.
    A page is therefore reachable only if every earlier page is readable and has a next-page token.
    ``page_metadata`` is scanned twice, so it should come from a materialized table.
    """
    readable = col("readable")
    is_last = col("is_last")
    size = col("size")
    sum_exprs = {"before": size, "pointers": to_indicator(readable & ~is_last)}
    is_accepted = readable & (col("pointers") == col("page") - 1)
    return with_prefix_sums(page_metadata, _RUN_KEY, "page", sum_exprs).select(
        *_RUN_KEY,
        "page",
        when(is_accepted, size).otherwise(0).alias("contracts"),
        "before",
        (is_accepted & is_last).alias("ends_run"),
    )


def summarize_runs(page_order: DataFrame) -> DataFrame:
    """Aggregate :func:`resolve_page_order` output to ``contracts`` and ``complete`` per run."""
    return page_order.groupBy(*_RUN_KEY).agg(
        F.sum("contracts").alias("contracts"), bool_or("ends_run").alias("complete")
    )


def parse_contracts(
    pages: DataFrame, page_order: DataFrame, runs: DataFrame
) -> DataFrame:
    """Parse the given runs into typed contract rows, each with its ``position`` in the run."""
    raw_cols = {
        name: col("contract")[name] for name in OPTION_FIELDS if name not in _RUN_KEY
    }
    typed_cols = [
        _cast_json_value(raw, OPTION_FIELDS[name]).alias(name)
        for name, raw in raw_cols.items()
    ]
    position = (col("before") + col("index") + 1).cast("int").alias("position")
    accepted_pages = page_order.where(col("contracts") > 0).join(
        runs.select(*_RUN_KEY, "complete"), _RUN_KEY
    )
    return (
        pages.join(accepted_pages, [*_RUN_KEY, "page"])
        .select(
            *_RUN_KEY,
            "before",
            "complete",
            posexplode("elements").alias("index", "element"),
        )
        .withColumn("contract", _parse_string_fields("element", raw_cols))
        .select(*_RUN_KEY, position, "complete", *typed_cols)
    )


def parse_fill_responses(files: DataFrame) -> DataFrame:
    """Return one row per account fills response, with its ``elements`` or a failure ``reason``."""
    fetched_at = parse_stamp(regexp_extract("path", _FILL_PATH_PATTERN, 2))
    return files.select(
        "path",
        regexp_extract("path", _FILL_PATH_PATTERN, 1).alias("account"),
        fetched_at.cast("date").alias("day"),
        fetched_at.alias("fetched_at"),
        _parse_failure_reason("[", "array").alias("reason"),
        from_json("content", "array<string>").alias("elements"),
    ).dropna(subset=["fetched_at"])


def parse_fills(responses: DataFrame) -> DataFrame:
    """Parse the responses into typed fill rows, each with its ``position`` in the response."""
    raw_cols = {name: col("fill")[name] for name in _FILL_FIELDS}
    raw_cols["ts"] = coalesce(raw_cols["transaction_time"], raw_cols["Date"])
    return (
        responses.select("*", posexplode("elements").alias("index", "element"))
        .withColumn("fill", _parse_string_fields("element", _FILL_FIELDS))
        .select(
            "account",
            "day",
            (col("index") + 1).alias("position"),
            *(
                parse(raw_cols[name], data_type).alias(name)
                for name, data_type in FILL_TYPES.items()
            ),
            "fetched_at",
        )
    )


def _parse_failure_reason(opening_char: str, expected_type: str) -> Column:
    content = col("content")
    is_expected_type = content.rlike(rf"\A\s*\{opening_char}")
    return when(~is_json(content), "not valid JSON").when(
        ~is_expected_type, f"not a JSON {expected_type}"
    )


def _parse_string_fields(json_col: str, field_names: Iterable[str]) -> Column:
    return from_json(json_col, ", ".join(f"{name} string" for name in field_names))


def _cast_json_value(raw_value: Column, data_type: str) -> Column:
    return parse(initcap(raw_value) if data_type == "boolean" else raw_value, data_type)
