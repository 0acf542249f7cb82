"""Tests for files that are appended to or overwritten, using synthetic and deliberately corrupt data."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import INF, NAN, day, create_df, write_landing_files, records
from wickmill.jobs import bar_sync, log_export
from wickmill.sources import layouts
from wickmill.sources.ledger import FileLedger
from wickmill.sources.stores import KeyedTable
from wickmill.streaming import growing_logs


def make_price_csv(*bars: tuple[int, object]) -> str:
    lines = [f"{day(day_index)},1,1,1,{close},5,0,0" for day_index, close in bars]
    return "\r\n".join([layouts.BAR_HEADER, *lines])


def test_bar_sync_is_independent_of_version_batching(spark, output):
    contents = [
        make_price_csv((0, 1), (1, 2), (2, ""), (3, 4), (4, 5)),
        make_price_csv((1, "2.0"), (2, "NaN"), (4, 6)),
        make_price_csv((1, "junk")),
        make_price_csv((1, 9), (1, 2), (2, ""), (3, 4), (4, 6)),
        "",
    ]
    versions = [
        (n, "bars/A_yearly.csv", None, text) for n, text in enumerate(contents, start=1)
    ]
    scenarios = {"whole": [versions], "cut": [versions[:2], versions[1:], versions[:1]]}
    for name, batches in scenarios.items():
        for batch in batches:
            bar_sync.apply_bar_versions(
                create_df(spark, "file_versions", batch), f"{output}/{name}"
            )
        bars_df = bar_sync.synced_bars(spark, f"{output}/{name}").read()
        assert records(bars_df, "date", "close", "version_id", "changed_in") == [
            (day(1), 2, 4, 1),
            (day(2), None, 4, 1),
            (day(3), 4, 4, 4),
            (day(4), 6, 4, 2),
        ]
        quarantine_df = bar_sync.get_sync_quarantine_table(
            spark, f"{output}/{name}"
        ).read()
        assert records(quarantine_df, "version_id", "reason") == [
            (3, "bad value for close")
        ]


def test_syncs_file_overwritten_after_interrupted_run(
    spark, landing, output, monkeypatch
):
    write_landing_files(landing, {"bars/A_yearly.csv": make_price_csv((0, 1))})
    write_landing_files(landing, {"bars/B_yearly.csv": make_price_csv((0, 2))})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileLedger, "record", Mock(side_effect=InterruptedError))
        bar_sync.sync_bar_folder(spark, landing, output)
    write_landing_files(landing, {"bars/A_yearly.csv": make_price_csv((1, 3))})
    bars_df = bar_sync.sync_bar_folder(spark, landing, output)
    assert records(bars_df, "symbol", "close", "changed_in") == [
        ("A", 3, 1),
        ("B", 2, 0),
    ]


def test_log_tailing_loads_each_complete_line_exactly_once(
    spark, landing, output, monkeypatch
):
    def write_log(*closes, truncate_chars=0):
        lines = [f"2025-05-01 10:00:00,A,0.5,{close}" for close in closes]
        text = "\r\n".join([layouts.RUN_PREDICTION_HEADER, *lines, ""])
        write_landing_files(
            landing, {"predictions/one.csv": text[: len(text) - truncate_chars]}
        )

    write_log(1, "junk", 1, truncate_chars=1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", Mock(side_effect=InterruptedError))
        growing_logs.tail_log_folder(spark, landing, output)
    for closes in ([1, "junk", 1], [7]):
        write_log(*closes)
        lines_df = growing_logs.tail_log_folder(spark, landing, output)
    expected = [(1, 2, 0, 1), (1, 4, 1, 1), (2, 2, 2, 7)]
    assert records(lines_df, "generation", "line_no", "version_id", "close") == expected
    assert records(growing_logs.read_rejected_lines(spark, output), "line_no") == [(3,)]


def test_exports_very_large_probabilities_with_exact_digits(spark, output):
    values = [
        1e23,
        -1.7976931348623157e308,
        2.0**63,
        2.0**63 - 1024,
        2**33 + 0.1,
        -1e15 - 0.125,
    ]
    values += [2**40 + 2**-7, 2**33 - 2**-20, 123456789012345678901.0, -0.25]
    predictions_df = create_df(
        spark, "prediction_log", [(datetime(2025, 1, 1), "A", v) for v in values]
    )
    log_export.export_predictions(predictions_df, output, 0)
    exported_df = log_export.get_prediction_csv_log(spark, output).read()
    assert records(exported_df, "ProbUp") == sorted(
        (f"{value:.6f}",) for value in values
    )


def test_exported_logs_preserve_text_and_round_exactly(spark, output):
    # This local time does not exist in New York: it falls in the daylight saving gap.
    ts = datetime(2025, 3, 9, 2, 30, 0, 999_999)
    special_chars = ' é,"a"\r\nb\nc\r'
    predictions = [
        (ts, special_chars, 0.0000005, NAN, ""),
        (ts, "A\\", 0.0078125, 1e-7, "x"),
    ]
    predictions += [(ts, "B", INF, None, None)] * 2
    for _ in range(2):
        log_export.export_predictions(
            create_df(spark, "prediction_log", predictions), output, 0
        )
        log_export.export_trades(create_df(spark, "trade_log"), output, 0)

    lines_df = log_export.read_exported_lines(spark, output)
    assert set(records(lines_df, "log_name", "date_time")) == {
        ("predictions", "2025-03-09 02:30:00")
    }
    assert records(lines_df, "symbol", "prob_up", "close", "mode") == [
        (special_chars, "0.000000", None, None),
        ("A\\", "0.007812", 1e-7, "x"),
        *[("B", None, None, None)] * 2,
    ]
    for file in Path(output, "prediction_log_csv").rglob("part-*"):
        content = file.read_bytes()
        header = f"{layouts.PREDICTION_HEADER}\r\n".encode()
        assert content.rindex(header) == 0 and content.endswith(b"\r\n")
    (file,) = Path(output, "trade_log_csv").rglob("part-*")
    assert file.read_bytes() == f"{layouts.TRADE_LOG_HEADER}\r\n".encode()
