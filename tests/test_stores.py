from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, lit, raise_error, when

from tests.builders import create_df, records
from wickmill.operators.ranking import with_rank, with_prefix_sums
from wickmill.sources.scratch import materialized, get_checkpoint_dir
from wickmill.sources.stores import AppendLog, KeyedTable, SnapshotTable

SCHEMA = "key string, value int"


def rows(spark, *key_values):
    return create_df(spark, SCHEMA, key_values)


def pairs(df):
    return records(df, "key", "value")


def make_failing_df(spark):
    value = when(col("id") == 7, raise_error("stopped")).otherwise(1)
    return spark.range(8, numPartitions=4).select(
        lit("a").alias("key"), value.alias("value")
    )


def test_append_log_is_idempotent_per_batch_and_keeps_duplicate_rows(spark, output):
    log = AppendLog(spark, output, SCHEMA, ["key"])
    assert pairs(log.read()) == []
    log.append(rows(spark, ("a", 1), ("a", 1)), "first/batch")
    log.append(rows(spark, ("a", 9)), "first/batch")
    log.append(rows(spark), 1)
    log.append(rows(spark, ("007", 2)))
    assert pairs(log.read()) == [("007", 2), ("a", 1), ("a", 1)]
    assert pairs(log.read("first/batch")) == [("a", 1), ("a", 1)]


def test_failed_write_leaves_stores_unchanged(spark, output):
    log = AppendLog(spark, f"{output}/log", SCHEMA)
    snapshot = SnapshotTable(spark, f"{output}/snapshot")
    table = KeyedTable(spark, f"{output}/table", SCHEMA, ["key"])
    for store, write in (
        (log, log.append),
        (snapshot, snapshot.replace),
        (table, table.upsert),
    ):
        write(rows(spark, ("a", 5)))
        with pytest.raises(Exception, match="stopped"):
            write(make_failing_df(spark))
        assert pairs(store.read()) == [("a", 5)]


def test_snapshot_replace_does_not_affect_existing_readers(spark, output):
    snapshot = SnapshotTable(spark, output)
    with pytest.raises(FileNotFoundError):
        snapshot.current()
    first_df = snapshot.replace(rows(spark, ("a", 1)))
    snapshot.replace(rows(spark, ("b", 2)))
    assert (pairs(first_df), pairs(snapshot.read())) == ([("a", 1)], [("b", 2)])


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upsert_replaces_all_rows_per_key_and_keeps_version_history(
    spark, output, compact_after
):
    table = KeyedTable(spark, output, SCHEMA, ["key"], compact_after=compact_after)
    table.upsert(rows(spark, ("a", 1), ("a", 2), ("b", 1)))
    table.upsert(rows(spark, ("a", 3), ("c", 1)))
    table.upsert(rows(spark, ("c", None)))
    assert not table.upsert(rows(spark, ("z", 0)), version=1)
    assert pairs(table.read()) == [("a", 3), ("b", 1), ("c", None)]
    assert pairs(table.read(0)) == [("a", 1), ("a", 2), ("b", 1)]
    assert pairs(table.read(-1)) == []
    assert pairs(table.written_after(1)) == [("c", None)]
    incoming_df = rows(spark, ("a", 3), ("b", 2), ("d", 0))
    assert pairs(table.newer_than_stored(incoming_df, "value")) == [("b", 2), ("d", 0)]


def test_compaction_rewrites_only_changed_buckets_and_preserves_deletes(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["key"], compact_after=2, bucketed=True)
    table.upsert(rows(spark, *((key, 0) for key in "abcdef")))
    table.upsert(rows(spark, ("b", 1)))
    table.upsert(rows(spark, ("a", 2)))
    table.upsert(rows(spark), clearing=rows(spark, ("a", None)))
    assert len(list(Path(output, "compacted/version=3").glob("bucket=*"))) == 1
    assert pairs(table.read()) == [("b", 1), *((key, 0) for key in "cdef")]
    assert pairs(table.lookup(rows(spark, ("a", 0), ("b", 0)), 2)) == [
        ("a", 2),
        ("b", 1),
    ]
    assert pairs(table.lookup(rows(spark))) == []


def test_sheet_table_round_trips_after_compaction(spark, output):
    initial_df = create_df(
        spark, "text string, key string", [(' "a", b', "007"), ("c", "y")]
    )
    table = replace(
        KeyedTable.of_sheets(initial_df, output, ["key"], ["text"]), compact_after=2
    )
    table.upsert(initial_df)
    table.upsert(initial_df.where("key = 'y'").withColumn("text", lit("d")))
    assert records(table.read(), "key", "text") == [("007", ' "a", b'), ("y", "d")]


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with materialized(spark.range(3), spark) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
            and file.exists()
        )
    assert not file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_ranks_are_consecutive_across_range_partitions_and_duplicates(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data = [("hot", 5)] * 400 + [
        (key, n) for key in ("a", "hot", "z") for n in range(200)
    ]
    ranked_df = with_rank(
        rows(spark, *data).repartition(8), [desc("value")], within=["key"]
    )
    expected = [
        (key, rank, value)
        for key in ("a", "hot", "z")
        for rank, value in enumerate(
            sorted((v for k, v in data if k == key), reverse=True), 1
        )
    ]
    assert records(ranked_df, "key", "rank", "value") == expected


def test_task_retries_do_not_lose_or_duplicate_rows(spark, output):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    df = rows(spark, *(("a", n // 2) for n in range(100))).mapInArrow(
        fail_first_attempt, SCHEMA
    )
    ranked_df = with_rank(df, ["value"])
    log = AppendLog(spark, output, ranked_df.schema)
    log.append(ranked_df.mapInArrow(fail_first_attempt, ranked_df.schema))
    assert records(log.read(), "rank", "value") == [(n + 1, n // 2) for n in range(100)]


def test_prefix_sums_accumulate_across_blocks_and_gaps(spark):
    values = [1, 2, 3, 4, 9, 10, 25]
    df = rows(spark, *(("a", n) for n in values), ("b", 9))
    sums_df = with_prefix_sums(
        df, ["key"], "value", {"total": col("value")}, block_size=3
    )
    expected = [("a", n, sum(values[:index])) for index, n in enumerate(values)] + [
        ("b", 9, 0)
    ]
    assert records(sums_df, "key", "value", "total") == expected
