"""Retention tests. All files are synthetic, and some are intentionally corrupted."""

from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import create_df, records
from tests.test_changing_files import make_price_csv
from wickmill.jobs import file_history
from wickmill.session import run_concurrently
from wickmill.sources import folders
from wickmill.sources.archive import PartitionedArchive
from wickmill.sources.retention import (
    RETENTION_SETTING,
    find_expired_folders,
    delete_or_mark_expired,
)
from wickmill.sources.stores import KeyedTable, SnapshotTable

SCHEMA = "key string, value int"


@pytest.fixture
def no_retention(spark):
    spark.conf.set(RETENTION_SETTING, "0")
    yield
    spark.conf.unset(RETENTION_SETTING)


def count_files(*folder: str) -> int:
    return len(list(Path(*folder).rglob("part-*")))


def test_file_count_stays_bounded_and_previous_version_stays_readable(
    spark, output, no_retention
):
    snapshot = SnapshotTable(spark, f"{output}/whole")
    table = KeyedTable(
        spark, f"{output}/keyed", SCHEMA, ["key"], compact_after=4, bucketed=True
    )
    table.upsert(create_df(spark, SCHEMA, [(key, 0) for key in "abcdef"]))
    file_counts = []
    for version in range(1, 41):
        df = create_df(spark, SCHEMA, [("a", version)])
        run_concurrently(
            spark, lambda: snapshot.replace(df), lambda: table.upsert(df, version)
        )
        file_counts.append(count_files(output))
        if version >= 38:
            assert records(table.lookup(df, version - 1), "value") == [(version - 1,)]
    assert (
        max(file_counts[20:]) <= max(file_counts[:20])
        and count_files(snapshot.path) == 1
    )
    assert records(table.read(), "key", "value") == [
        ("a", 40),
        *((key, 0) for key in "bcdef"),
    ]
    with pytest.raises(FileNotFoundError, match="expired"):
        table.read(20)


def test_versions_from_earlier_runs_are_marked_expired_but_not_deleted(
    spark, output, no_retention, monkeypatch
):
    snapshot = SnapshotTable(spark, output)
    df = create_df(spark, SCHEMA, [("a", 1)])
    snapshot.replace(df)
    monkeypatch.setattr(folders, "_PUBLISHED", set())
    for _ in range(2):
        snapshot.replace(df)
    delete_or_mark_expired(spark, [f"{snapshot.current()}/../version=0"])
    assert sorted(path.name for path in Path(output).iterdir()) == [
        "version=0",
        "version=2",
    ]
    assert list(find_expired_folders(spark, output)) == [f"{output}/version=0"]


def test_superseded_versions_expire_after_one_week_and_replay_does_not_restore_them(
    spark, output, monkeypatch
):
    def make_version(version_id, symbol, hour, close):
        timestamp = datetime(2025, 3, 5) + timedelta(hours=hour)
        return (
            version_id,
            f"bars/{symbol}_yearly.csv",
            timestamp,
            make_price_csv((0, close), (1, "inf")),
        )

    def store_batch(batch):
        file_history.store_versions(create_df(spark, "file_versions", batch), output)

    def read_summary():
        return records(
            file_history.summarize_versions(spark, output), "version_id", "value_sum"
        )

    first_batch = [
        make_version(1, "A", 0, 1),
        make_version(2, "A", 1, 2),
        make_version(3, "A", 2, 3),
    ]
    first_batch += [(4, "bars/A_yearly.csv", datetime(2030, 1, 1), "junk")]
    second_batch = [make_version(5, "B", 170, 5), make_version(6, "B", 0, 6)]
    store_batch(first_batch)
    pre_expiry_df = file_history.read_version_rows(
        create_df(spark, "version_id long", [(2,), (3,)]), output
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedArchive, "remove", Mock(side_effect=InterruptedError))
        store_batch(second_batch)
    assert read_summary() == [(2, 2), (3, 3), (6, 6)]

    store_batch(first_batch + second_batch)
    assert read_summary() == [(2, 2), (3, 3), (6, 6)]
    assert (
        count_files(output, "file_history/rows/writes") == 3
        and pre_expiry_df.count() == 4
    )
