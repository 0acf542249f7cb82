from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import (
    INF,
    NAN,
    day,
    create_df,
    records,
    corrupt_files_keeping_metadata,
)
from wickmill.jobs import option_history
from wickmill.sources.archive import PartitionedArchive, by_day
from wickmill.sources.stores import KeyedTable

SCHEMA = "key string, date date, value int"


@pytest.fixture
def archive(spark, output):
    return PartitionedArchive(spark, output, SCHEMA, ["key"], by_day("date"), ["value"])


def rows(spark, *entries):
    return create_df(
        spark, SCHEMA, [(key, n if n is None else day(n), v) for key, n, v in entries]
    )


def get_data_file_mtimes(output: str) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in Path(output, "writes").rglob("part-*")
    }


def test_appends_do_not_rewrite_files_and_reads_prune_files(spark, archive, output):
    before = {}
    for n in range(40):
        archive.add(rows(spark, (f"k{n}", n // 2, n), ("k0", 0, 0)))
        after = get_data_file_mtimes(output)
        assert before.items() <= after.items() and len(after) == n + 1
        before = after
    assert archive.read().count() == 41

    corrupt_files_keeping_metadata(
        file for file in before if f"period={day(7)}" not in str(file)
    )
    assert records(archive.read(day(7), day(7)), "value") == [(14,), (15,)]
    corrupt_files_keeping_metadata(file for file in before if "/15-" not in str(file))
    assert records(
        archive.lookup(rows(spark, ("k15", 0, 0), ("x", 0, 0))), "value"
    ) == [(15,)]


def test_upsert_rewrites_only_affected_partitions_and_isolates_readers(
    spark, archive, output
):
    archive.upsert(
        rows(spark, ("a", 0, 1), ("a", 1, 2), ("b", 1, 3), ("b", 2, 4), ("c", None, 5))
    )
    snapshot_df = archive.read()
    before = get_data_file_mtimes(output)
    archive.upsert(rows(spark, ("a", 3, 6)), clearing=rows(spark, ("c", 0, 0)))
    assert records(archive.read(), "key", "value") == [("a", 6), ("b", 3), ("b", 4)]
    written_partitions = {
        file.parents[1].name for file in get_data_file_mtimes(output).keys() - before
    }
    assert written_partitions == {f"period={day(1)}", f"period={day(3)}"}
    assert snapshot_df.count() == 5

    replace(archive, retention=timedelta()).expire()
    assert len(get_data_file_mtimes(output)) == archive.read().count() == 3


def test_write_interrupted_before_manifest_commit_is_discarded(
    spark, archive, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", Mock(side_effect=InterruptedError))
        archive.add(rows(spark, ("a", 0, 1)))
    assert archive.read().isEmpty()
    archive.add(rows(spark, ("a", 0, 2)))
    assert (
        records(archive.read(), "value") == [(2,)]
        and len(get_data_file_mtimes(output)) == 1
    )


def test_range_partitioning_splits_hot_key_and_keeps_other_keys_clustered(
    spark, configure, archive
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    archive.add(
        rows(spark, *(("hot" if n % 2 else f"k{n % 20}", 0, n) for n in range(800)))
    )
    folder_counts = dict(
        records(archive.manifest().groupBy("key").count(), "key", "count")
    )
    assert folder_counts.pop("hot") >= 4 and max(folder_counts.values()) <= 2


def test_as_of_join_matches_orders_to_chain_and_nearest_contracts(spark, output):
    first_ts = datetime(2025, 5, 1, 10)
    second_ts = datetime(2025, 5, 6, 10)

    def make_contract(
        contract_id, strike, expiry_day=9, snapshot_ts=first_ts, **overrides
    ):
        terms = {
            "id": contract_id,
            "strike_price": strike,
            "expiration_date": date(2025, 5, expiry_day),
        }
        snapshot_fields = {
            "underlying_symbol": "A",
            "snapshot_ts": snapshot_ts,
            "close_price": 1.5,
        }
        return {
            **terms,
            **snapshot_fields,
            "type": "call",
            "tradable": True,
            **overrides,
        }

    first_chain = [
        make_contract("low", 8.0),
        make_contract("b", 10.0),
        make_contract("a", 10.0),
        make_contract("high", 12.0),
    ]
    first_chain += [
        make_contract("today", 11.0, 1),
        make_contract("far", 11.0, 30),
        make_contract("endless", INF),
    ]
    first_chain += [make_contract("halted", 11.0, tradable=False)]
    first_chain += [make_contract("put", 50.0, type="put", close_price=NAN)] * 2
    second_chain = [make_contract("only", 1.0, snapshot_ts=second_ts)]
    for batch in (second_chain, first_chain + second_chain):
        option_history.archive_snapshots(
            create_df(spark, "option_contracts", batch), output
        )

    orders = {
        "before": (first_ts - timedelta(seconds=1), 11.0, (None, None, None, None)),
        "tie": (first_ts, 11.0, (first_ts, 9, "a", "put")),
        "days later": (
            second_ts - timedelta(hours=1),
            11.1,
            (first_ts, 9, "high", "put"),
        ),
        "all equally far": (first_ts, 1e300, (first_ts, 9, "low", "put")),
        "unpriced": (first_ts, NAN, (first_ts, 9, None, None)),
        "next": (second_ts, 11.0, (second_ts, 1, "only", None)),
        "expired": (datetime(2026, 1, 1), 11.0, (second_ts, 1, None, None)),
    }
    trade_log_df = create_df(
        spark, "trade_log", [(k, ts, "A", 0, 1, p) for k, (ts, p, _) in orders.items()]
    )
    results = option_history.get_chains_as_of_orders(trade_log_df, output).collect()
    assert {
        r.order_id: (r.snapshot_ts, r.contracts, r.call_id, r.put_id) for r in results
    } == {key: expected for key, (_, _, expected) in orders.items()}
    assert {(row.call_price, row.put_price) for row in results} == {
        (1.5, None),
        (None, None),
    }

    corrupt_files_keeping_metadata(
        file
        for file in get_data_file_mtimes(f"{output}/option_history")
        if "05-01" in str(file)
    )
    assert records(
        option_history.get_chain_as_of(spark, output, "A", second_ts), "id"
    ) == [("only",)]
