"""DuckDB SQL versions of the file import queries, reading directly from the file archive."""

from collections.abc import Mapping, Sequence

from wickmill.plans.performance_sql import HEADLINE_FIGURES, PNL
from wickmill.schemas import OPTION_FIELDS
from wickmill.sources import layouts

_LINES = r"regexp_split_to_array(content, '\r?\n')"
_TIMESTAMP_FORMAT = "'%Y-%m-%d_%H-%M-%S'"


def _build_csv_rows_sql(
    path_pattern: str,
    headers: Sequence[str],
    leading_cols: str,
    fields: Mapping[str, tuple[str, str]],
    source: str = "landed_files",
) -> str:
    """Build SQL that parses the valid rows of CSV files with a matching path and header.

    ``fields`` maps each column to a string expression over the split line ``f`` and a SQL type.
    """
    raw_cols = ", ".join(
        f"nullif({expr}, '') AS {name}_text" for name, (expr, _) in fields.items()
    )
    casts = {
        name: f"TRY_CAST({name}_text AS {dtype})" for name, (_, dtype) in fields.items()
    }
    is_castable = " AND ".join(
        f"({name}_text IS NULL OR {cast} IS NOT NULL)" for name, cast in casts.items()
    )
    typed_cols = ", ".join(
        (
            f"nullif({casts[name]}, 'NaN') AS {name}"
            if dtype == "double"
            else f"{casts[name]} AS {name}"
        )
        for name, (_, dtype) in fields.items()
    )
    return f"""
WITH files AS (
  SELECT * EXCLUDE (content), regexp_extract(path, '{path_pattern}', 1) AS name_part, {_LINES} AS lines
  FROM {source} WHERE regexp_full_match(path, '{path_pattern}') AND lines[1] IN {list(headers)}),
lines AS (
  SELECT * EXCLUDE (lines), lines[1] AS header, unnest(lines) AS line,
         generate_subscripts(lines, 1)::INT AS line_no
  FROM files),
fields AS (
  SELECT *, string_split(line, ',') AS f, {raw_cols} FROM lines
  WHERE line_no > 1 AND len(f) = len(string_split(header, ',')))
SELECT path, line_no, {leading_cols} {typed_cols} FROM fields WHERE {is_castable}
"""


def _map_fields_by_position(**types: str) -> dict[str, tuple[str, str]]:
    return {
        name: (f"f[{i}]", dtype)
        for i, (name, dtype) in enumerate(types.items(), start=1)
    }


def _build_bar_rows_sql(leading_cols: str = "", source: str = "landed_files") -> str:
    fields = {
        "date": ("f[1][:10]", "date"),
        "open": ("f[2]", "double"),
        "high": ("f[3]", "double"),
        "low": ("f[4]", "double"),
        "close": ("f[5]", "double"),
        "volume": ("if(len(f) = 8, f[6], f[7])", "bigint"),
        "dividends": ("if(len(f) = 8, f[7], '0')", "double"),
        "splits": ("if(len(f) = 8, f[8], '0')", "double"),
        "adj_close": ("if(len(f) = 8, '', f[6])", "double"),
    }
    headers = [layouts.BAR_HEADER, layouts.OLD_BAR_HEADER]
    leading_cols = f"{leading_cols} name_part AS symbol,"
    return _build_csv_rows_sql(
        r"bars/([^/]+)_yearly\.csv", headers, leading_cols, fields, source
    )


def build_trade_log_rows_sql(
    leading_cols: str = "", source: str = "landed_files"
) -> str:
    """Build SQL that parses valid trade log rows from ``source``, prepending ``leading_cols``."""
    fields = _map_fields_by_position(
        ts="timestamp",
        symbol="string",
        prob_up="double",
        qty="int",
        entry_price="double",
        stop_loss="double",
        take_profit="double",
        order_id="string",
    )
    leading_cols = f"{leading_cols} name_part AS account,"
    headers = [layouts.TRADE_LOG_HEADER]
    return _build_csv_rows_sql(
        r"trade_logs/([^/]+)\.csv", headers, leading_cols, fields, source
    )


def build_prediction_rows_sql(
    leading_cols: str = "", source: str = "landed_files"
) -> str:
    """Build SQL that parses valid prediction rows from ``source``, prepending ``leading_cols``."""
    fields = _map_fields_by_position(
        ts="timestamp", symbol="string", prob_up="double", close="double", mode="string"
    )
    headers = [layouts.PREDICTION_HEADER, layouts.RUN_PREDICTION_HEADER]
    leading_cols = f"{leading_cols} name_part AS account,"
    return _build_csv_rows_sql(
        r"predictions/([^/]+)\.csv", headers, leading_cols, fields, source
    )


BAR_FILES_IMPORT = _build_bar_rows_sql()
TRADE_LOG_FILES_IMPORT = build_trade_log_rows_sql()
PREDICTION_FILES_IMPORT = build_prediction_rows_sql()

BAR_FILES_SYNC = f"""
WITH loaded AS MATERIALIZED (
  SELECT * EXCLUDE (path, line_no) FROM ({_build_bar_rows_sql("version_id,", "file_versions")})
  WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY version_id, date ORDER BY line_no DESC) = 1),
versions AS (
  SELECT *, lead(version_id) OVER (PARTITION BY symbol ORDER BY version_id) AS next_id
  FROM (SELECT DISTINCT symbol, version_id FROM loaded)),
changes AS (
  SELECT * FROM loaded
  EXCEPT
  SELECT * EXCLUDE (next_id) REPLACE (next_id AS version_id)
  FROM loaded JOIN versions USING (symbol, version_id))
SELECT loaded.* EXCLUDE (version_id), version_id, changed_in
FROM loaded JOIN versions USING (symbol, version_id)
JOIN (SELECT symbol, date, max(version_id) AS changed_in FROM changes GROUP BY ALL)
  USING (symbol, date)
WHERE next_id IS NULL
"""


def _build_result_rows_sql(leading_cols: str = "", source: str = "landed_files") -> str:
    fields = _map_fields_by_position(
        ts="timestamp",
        symbol="string",
        qty="double",
        entry_price="double",
        filled_price="double",
        status="string",
        pnl="double",
    )
    headers = [layouts.RESULT_HEADER, layouts.OLD_RESULT_HEADER]
    leading_cols = f"{leading_cols} name_part AS account,"
    return _build_csv_rows_sql(
        r"results/([^/]+)\.csv", headers, leading_cols, fields, source
    )


STORED_VERSION_EXPIRY = f"""
WITH lines AS (
  SELECT version_id, close AS value FROM ({_build_bar_rows_sql("version_id,", "file_versions")})
  UNION ALL SELECT version_id, pnl FROM ({_build_result_rows_sql("version_id,", "file_versions")}))
SELECT version_id, path, modified_at,
       lead(modified_at) OVER (PARTITION BY path ORDER BY version_id) AS superseded_at,
       count(*) AS row_count, coalesce(sum(value) FILTER (isfinite(value)), 0) AS value_sum
FROM lines JOIN file_versions USING (version_id) GROUP BY version_id, path, modified_at
QUALIFY superseded_at IS NULL OR superseded_at >= max(modified_at) OVER () - INTERVAL 168 HOURS
"""

RESULT_FILES_IMPORT = f"""
SELECT * REPLACE (if(starts_with(status, 'OrderStatus.'), lower(status[13:]), status) AS status)
FROM ({_build_result_rows_sql()})
"""

ACCOUNT_PERFORMANCE = f"""
SELECT account, {HEADLINE_FIGURES}
FROM (SELECT * REPLACE ({PNL} AS pnl) FROM ({RESULT_FILES_IMPORT})) GROUP BY account
"""

_FILL_ROWS = _build_csv_rows_sql(
    r"fill_exports/([^/]*)\.csv",
    [layouts.FILL_HEADER, layouts.OLD_FILL_HEADER],
    "",
    _map_fields_by_position(
        symbol="string", qty="double", side="string", price="double", ts="timestamptz"
    ),
)
FILL_FILES_IMPORT = (
    f"SELECT *, timezone('America/New_York', ts)::DATE AS day FROM ({_FILL_ROWS})"
)

OPTION_FILES_IMPORT = _build_csv_rows_sql(
    r"option_files/[^/]+_options_([-_0-9]{19})\.csv",
    [layouts.OPTION_HEADER],
    f"strptime(name_part, {_TIMESTAMP_FORMAT}) AS snapshot_ts,",
    _map_fields_by_position(**OPTION_FIELDS),
)

LANDED_FILE_AUDIT = f"""
SELECT path, split_part(path, '/', 1) AS folder,
       CASE WHEN is_csv THEN nullif(lines[1], '') END AS header,
       CASE WHEN is_csv THEN len(data) END AS data_lines,
       CASE WHEN is_csv
            THEN len(list_filter(data, lambda line: len(string_split(line, ',')) <> width))
       END AS ragged_lines,
       CASE WHEN NOT is_csv AND NOT ends_with(path, '.json') THEN 'foreign'
            WHEN lines[1] = '' AND len(data) = 0 THEN 'blank'
            WHEN NOT is_csv AND NOT json_valid(content) THEN 'broken'
            WHEN data_lines = 0 THEN 'header_only' WHEN ragged_lines > 0 THEN 'ragged'
            ELSE 'ok' END AS state
FROM (SELECT *, ends_with(path, '.csv') AS is_csv, {_LINES} AS lines,
             list_filter(lines[2:], lambda line: line <> '') AS data,
             len(string_split(lines[1], ',')) AS width
      FROM landed_files)
"""

_PAGINATION_CTE = rf"""
WITH RECURSIVE pages AS MATERIALIZED (
  SELECT split_part(path, '/', 2) AS underlying_symbol,
         try_strptime(split_part(path, '/', 3), {_TIMESTAMP_FORMAT}) AS snapshot_ts,
         TRY_CAST(regexp_extract(path, '(\d+)\.json$', 1) AS INT) AS page,
         TRY_CAST(content AS JSON) AS body, json_type(body) = 'OBJECT' AS readable,
         coalesce(body ->> 'next_page_token', '') = '' AS is_last
  FROM landed_files
  WHERE regexp_full_match(path, 'option_pages/[^/]+/[^/]+/\d+\.json')),
followed AS (
  SELECT * FROM pages WHERE page = 1 AND readable
  UNION ALL
  SELECT pages.* FROM followed JOIN pages USING (underlying_symbol, snapshot_ts)
  WHERE pages.page = followed.page + 1 AND NOT followed.is_last AND pages.readable)
"""

OPTION_FETCH_REPORT = f"""
{_PAGINATION_CTE}
SELECT underlying_symbol, snapshot_ts,
       coalesce(sum(json_array_length(body, '$.option_contracts')), 0)::BIGINT AS contracts,
       coalesce(bool_or(is_last), false) AS complete
FROM (SELECT DISTINCT underlying_symbol, snapshot_ts FROM pages)
LEFT JOIN followed USING (underlying_symbol, snapshot_ts)
GROUP BY underlying_symbol, snapshot_ts
"""

OPTION_SNAPSHOT_INGEST = f"""
{_PAGINATION_CTE},
elements AS (
  SELECT *, unnest(contracts) AS item, generate_subscripts(contracts, 1) AS place
  FROM (SELECT *, json_extract(body, '$.option_contracts[*]') AS contracts,
               bool_or(is_last) OVER (PARTITION BY underlying_symbol, snapshot_ts) AS complete
        FROM followed))
SELECT underlying_symbol, snapshot_ts,
       (row_number() OVER (PARTITION BY underlying_symbol, snapshot_ts ORDER BY page, place))::INT
           AS position,
       complete, item ->> 'id' AS id, item ->> 'symbol' AS symbol,
       TRY_CAST(item ->> 'tradable' AS BOOLEAN) AS tradable,
       TRY_CAST(item ->> 'expiration_date' AS DATE) AS expiration_date, item ->> 'type' AS type,
       TRY_CAST(item ->> 'strike_price' AS DOUBLE) AS strike_price,
       TRY_CAST(item ->> 'open_interest' AS BIGINT) AS open_interest,
       TRY_CAST(item ->> 'close_price' AS DOUBLE) AS close_price
FROM elements
"""

DAILY_FILLS_EXPORT = rf"""
WITH fetches AS (
  SELECT split_part(path, '/', 2) AS account,
         try_strptime(split_part(path, '/', 3)[:-6], {_TIMESTAMP_FORMAT}) AS fetched_at,
         fetched_at::DATE AS day, json_extract(TRY_CAST(content AS JSON), '$[*]') AS items
  FROM landed_files
  WHERE regexp_full_match(path, 'fill_pages/[^/]+/[^/]+\.json') AND len(items) > 0
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY account, day))
SELECT account, day, place::INT AS position, item ->> 'symbol' AS symbol,
       TRY_CAST(item ->> 'qty' AS DOUBLE) AS qty, item ->> 'side' AS side,
       TRY_CAST(item ->> 'price' AS DOUBLE) AS price,
       TRY_CAST(coalesce(item ->> 'transaction_time', item ->> 'Date') AS TIMESTAMPTZ) AS ts
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM fetches)
"""
