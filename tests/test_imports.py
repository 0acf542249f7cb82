"""Tests for file imports. All input files are synthetic, and many are deliberately corrupt."""

import json
from datetime import date, datetime
from pathlib import Path

from tests.builders import (
    create_df,
    write_landing_files,
    records,
    corrupt_files_keeping_metadata,
    read_part_files,
)
from wickmill.jobs import imports
from wickmill.sources import layouts
from wickmill.sources.landing import audit_files, read_files, restore_files


def test_imports_current_and_legacy_bar_layouts_exactly_once(spark, landing, output):
    header = layouts.BAR_HEADER
    old_header = layouts.OLD_BAR_HEADER
    lines = [
        header,
        "2025-05-01 00:00:00-04:00,1,2,0.5,1.5,3000000000,,0.0",
        "",
        "2025-05-02,1,2",
        header,
        "2025-05-03,1,2,0.5,1.5,10.5,0,0",
        "2025-05-04,1,2,0.5,NaN,10,0.25,0",
    ]
    write_landing_files(
        landing,
        {
            "bars/A.B_yearly.csv": "\r\n".join(lines),
            "bars/A.B_history.csv": "\n".join(lines),
            "bars/SEMI_yearly.csv": header.replace(",", ";") + "\n1;2\n",
            "bars/HEADER_yearly.csv": header + "\n",
            "bars/BLANK_yearly.csv": "\n",
            "bars/EMPTY_yearly.csv": "",
        },
    )
    imports.import_csv_files(spark, landing, output, layouts.BAR_FILES)
    write_landing_files(
        landing,
        {"bars/C-W_yearly.csv": f"{old_header}\n2025-05-01,1,2,0.5,1.5,1.4,7\n"},
    )
    imported_df = imports.import_csv_files(spark, landing, output, layouts.BAR_FILES)

    columns = ("symbol", "line_no", "date", "close", "volume", "dividends", "adj_close")
    assert records(imported_df, *columns) == [
        ("A.B", 2, date(2025, 5, 1), 1.5, 3_000_000_000, None, None),
        ("A.B", 7, date(2025, 5, 4), None, 10, 0.25, None),
        ("C-W", 2, date(2025, 5, 1), 1.5, 7, 0.0, 1.4),
    ]
    quarantine_df = imports.get_line_quarantine_table(
        spark, output, layouts.BAR_FILES
    ).read()
    assert records(quarantine_df, "path", "line_no", "reason") == [
        ("bars/A.B_yearly.csv", 4, "wrong field count"),
        ("bars/A.B_yearly.csv", 5, "bad value for date"),
        ("bars/A.B_yearly.csv", 6, "bad value for volume"),
        ("bars/SEMI_yearly.csv", 1, "unknown header"),
    ]


def test_preserves_line_numbers_when_file_is_split_across_partitions(
    spark, configure, landing, output
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [f"2025-05-01 10:00:00,A,0.5,{line_no}" for line_no in range(2, 500)]
    write_landing_files(
        landing,
        {"predictions/one.csv": "\r\n".join([layouts.RUN_PREDICTION_HEADER, *lines])},
    )
    imported_df = imports.import_csv_files(
        spark, landing, output, layouts.PREDICTION_FILES
    )
    assert records(imported_df, "line_no", "close", "mode") == [
        (n, n, None) for n in range(2, 500)
    ]


def scores(*closes) -> str:
    lines = [f"2025-05-01 10:00:00,A,0.5,{close}" for close in closes]
    return "\n".join([layouts.RUN_PREDICTION_HEADER, *lines, ""])


def test_replaces_rows_of_changed_files_and_skips_unchanged_files(
    spark, landing, output
):
    file_spec = layouts.PREDICTION_FILES
    initial_files = {
        "grows": scores(1),
        "redone": scores(2, "n/a"),
        "wiped": scores(3),
        "still": scores(4),
    }
    write_landing_files(
        landing,
        {f"predictions/{name}.csv": text for name, text in initial_files.items()},
    )
    imports.import_csv_files(spark, landing, output, file_spec)

    corrupt_files_keeping_metadata([Path(landing, "predictions/still.csv")])
    updated_files = {"grows": scores(1, 1), "redone": scores(5, 6.5), "wiped": scores()}
    updated_files |= {
        "marked": "\ufeff" + scores(7),
        "marked_and_cut": "\ufeff" + scores(8).strip(),
    }
    write_landing_files(
        landing,
        {f"predictions/{name}.csv": text for name, text in updated_files.items()},
    )
    for _ in range(2):
        imported_df = imports.import_csv_files(spark, landing, output, file_spec)
    expected = [
        ("grows", 1),
        ("grows", 1),
        ("redone", 5),
        ("redone", 6.5),
        ("still", 4),
    ]
    assert records(imported_df, "account", "close") == expected
    assert records(
        imports.get_line_quarantine_table(spark, output, file_spec).read(),
        "path",
        "reason",
    ) == [
        ("predictions/marked.csv", "unknown header"),
        ("predictions/marked_and_cut.csv", "unknown header"),
    ]
    assert imports.get_import_archive(spark, output, file_spec).version() == 1


def page(ids: str, token: str | None) -> str:
    contracts = [
        {"id": i, "tradable": True, "strike_price": "n/a", "size": "100"} for i in ids
    ]
    return json.dumps(
        {"option_contracts": contracts, "next_page_token": token}, indent=1
    )


def test_option_pagination_stops_at_last_page_or_first_missing_or_invalid_page(
    spark, landing, output
):
    page_without_contracts = '{"next_page_token": "t"}'
    pages_by_symbol = {
        "WHOLE": {
            1: page("ab", "t"),
            2: page_without_contracts,
            3: page("a", ""),
            4: page("x", ""),
        },
        "GAP": {1: page("c", "t"), 3: page("x", None)},
        "CUT": {1: page("d", "t"), 2: page("x", "t")[:-9], 3: page("x", None)},
        "LATE": {2: page("x", None)},
        "LIST": {1: "[]"},
    }
    for symbol, pages in pages_by_symbol.items():
        folder = f"option_pages/{symbol}/2025-05-01_09-30-00"
        write_landing_files(
            landing,
            {f"{folder}/{page_no}.json": body for page_no, body in pages.items()},
        )
    imports.ingest_option_pages(spark, landing, output)
    contracts_df = imports.ingest_option_pages(spark, landing, output)

    assert records(contracts_df, "underlying_symbol", "position", "id", "complete") == [
        ("CUT", 1, "d", False),
        ("GAP", 1, "c", False),
        ("WHOLE", 1, "a", True),
        ("WHOLE", 2, "b", True),
        ("WHOLE", 3, "a", True),
    ]
    parsed_values = records(
        contracts_df, "snapshot_ts", "tradable", "strike_price", "size"
    )
    assert set(parsed_values) == {(datetime(2025, 5, 1, 9, 30), True, None, 100)}
    quarantine_df = imports.get_page_quarantine_table(
        spark, output, "option_pages"
    ).read()
    assert records(quarantine_df, "reason") == [
        ("not a JSON object",),
        ("not valid JSON",),
    ]
    report_df = imports.option_runs(spark, output).read()
    contract_counts = dict(records(report_df, "underlying_symbol", "contracts"))
    assert contract_counts == {"WHOLE": 3, "GAP": 1, "CUT": 1, "LATE": 0, "LIST": 0}


def test_late_page_completes_snapshot_and_updates_report(spark, landing, output):
    partial_dir, complete_dir = (
        f"option_pages/{symbol}/2025-05-01_09-30-00" for symbol in ("CUT", "WHOLE")
    )
    partial_pages = {
        f"{partial_dir}/1.json": page("ab", "t"),
        f"{partial_dir}/2.json": "{",
    }
    write_landing_files(
        landing, partial_pages | {f"{complete_dir}/1.json": page("w", "")}
    )
    imports.ingest_option_pages(spark, landing, output)
    corrupt_files_keeping_metadata([Path(landing, complete_dir, "1.json")])
    write_landing_files(landing, {f"{partial_dir}/2.json": page("c", None)})
    contracts_df = imports.ingest_option_pages(spark, landing, output)

    assert records(contracts_df, "id", "complete") == [
        (contract_id, True) for contract_id in "abcw"
    ]
    report_df = imports.option_runs(spark, output).read()
    assert records(report_df, "contracts", "complete") == [(1, True), (3, True)]
    assert (
        imports.get_page_quarantine_table(spark, output, "option_pages")
        .read()
        .isEmpty()
    )


def test_only_valid_non_empty_fetch_replaces_daily_fills(spark, landing, output):
    fill = {"symbol": "A", "qty": "2", "side": "buy", "price": "1.5"}
    write_landing_files(
        landing,
        {
            "fill_pages/one/2025-05-01_10-00-00.json": json.dumps(
                [fill, {"qty": "n/a"}, 7]
            ),
            "fill_pages/one/2025-05-01_11-00-00.json": "[]",
            "fill_pages/one/2025-05-01_12-00-00.json": '{"message": "try later"}',
            "fill_pages/one/2025-05-02_10-00-00.json": json.dumps([fill]),
        },
    )
    first_day_df = imports.export_daily_fills(spark, landing, output, date(2025, 5, 1))
    assert records(first_day_df, "position", "qty") == [(1, 2.0), (2, None), (3, None)]

    updated_fill = {
        **fill,
        "qty": "5",
        "transaction_time": None,
        "Date": "2025-05-01T14:00:00.25Z",
    }
    write_landing_files(
        landing, {"fill_pages/one/2025-05-01_13-00-00.json": json.dumps([updated_fill])}
    )
    all_days_df = imports.export_daily_fills(spark, landing, output)
    assert records(all_days_df, "day", "qty") == [
        (date(2025, 5, 1), 5.0),
        (date(2025, 5, 2), 2.0),
    ]
    csv_text = read_part_files(
        f"{output}/daily_fills_csv/changes/version=1/account=one/day=2025-05-01"
    )
    assert (
        csv_text
        == "symbol,qty,side,price,Date\nA,5.0,buy,1.5,2025-05-01T14:00:00.250000Z\n"
    )


def test_restore_files_preserves_special_characters_and_prevents_path_traversal(
    spark, landing, tmp_path
):
    names = [
        "É+a b%41.csv",
        "_hidden.csv",
        "10:30.csv",
        "../../outside.csv",
        "deep/.dot.txt",
    ]
    names += ["口座" * 35 + ".csv", "a[1]{x,y}*?#\\.csv"]
    files = sorted((f"bars/{name}", f"é {name}\r\n") for name in names)
    restore_files(
        create_df(spark, "path string, content string", files), landing, "bars"
    )
    assert records(read_files(spark, landing, "bars"), "path", "content") == files
    assert [entry.name for entry in tmp_path.iterdir()] == ["landing zone"]


def test_audit_classifies_file_states(spark):
    files = [
        ("a/1.CSV", "x", "foreign"),
        ("a/2.csv", "\r\n\n", "blank"),
        ("a/3.json", "", "blank"),
        ("a/4.json", "{} x", "broken"),
        ("a/5.csv", "a,b\r\n\r\n", "header_only"),
        ("a/6.csv", "\n1,2", "ragged"),
        ("a/7.csv", "a,b\r\n1,\r\n", "ok"),
    ]
    audit_df = audit_files(create_df(spark, "path string, content string", files))
    assert records(audit_df, "path", "state") == [
        (path, state) for path, _, state in files
    ]
