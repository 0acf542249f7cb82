"""Tests that the option stream holds no table in driver memory. All contracts are synthetic."""

from datetime import datetime

from pyspark.sql import DataFrameWriter

from tests.builders import records, write_parquet_table
from tests.test_scaling import plan
from wickmill.plans.streams import stream_option_snapshots


def test_option_snapshot_stream_does_not_broadcast(spark, tmp_path, monkeypatch):
    def capture_plan_and_init(writer, df):
        plans.append(plan(df))
        original_init(writer, df)

    contract_keys = [
        ("A", 1, "a1"),
        ("B", 1, "b1"),
        ("A", 2, "a1"),
        ("A", 2, "a2"),
        ("A", 2, "a2"),
    ]
    contracts = [
        {
            "underlying_symbol": symbol,
            "snapshot_ts": datetime(2025, 4, day),
            "id": contract_id,
        }
        for symbol, day, contract_id in contract_keys
    ]
    write_parquet_table(
        tmp_path / "option_contracts.parquet", "option_contracts", contracts
    )
    plans = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan_and_init)
    chains_df = stream_option_snapshots(spark, str(tmp_path))
    assert records(chains_df, "underlying_symbol", "contracts") == [("A", 2), ("B", 1)]
    assert "Broadcast" not in "".join([*plans, plan(chains_df)])
