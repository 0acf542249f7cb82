import pytest

from tests.builders import records, make_random_walk_bars, write_parquet_table
from wickmill.cli import main
from wickmill.sources.layouts import OLD_BAR_HEADER
from wickmill.sources.stores import SnapshotTable
from wickmill.streaming.indicators import rsi_signals


def test_query_command_stores_result_under_query_name(spark, data_root, output, capsys):
    main(f"query weekday_pnl --data {data_root}/sf0.001 --output {output}".split())
    assert SnapshotTable(spark, f"{output}/queries/weekday_pnl").read().count() == 5
    assert "Wednesday" in capsys.readouterr().out


def test_stream_command_processes_inbox_files(spark, tmp_path, output):
    write_parquet_table(
        tmp_path / "inbox/bars/first.parquet",
        "bars",
        make_random_walk_bars("A", 60, swing=0.3),
    )
    write_parquet_table(tmp_path / "positions.parquet", "positions", [])
    main(
        f"stream rsi --inbox {tmp_path}/inbox --data {tmp_path} --output {output}".split()
    )
    assert set(records(rsi_signals(spark, output).read(), "action")) == {("buy",)}


def test_missing_table_error_includes_table_name(spark, output):
    with pytest.raises(SystemExit, match="reads trade_log"):
        main(["reconcile", "--output", output])
