from unittest.mock import Mock

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import least, lit

from tests.builders import records
from wickmill.sources.replay import TableReplay
from wickmill.streaming.sinks import start_foreach_batch


def test_replay_yields_non_empty_batches_without_partitioned_write(
    spark, output, monkeypatch
):
    def collect_batch(batch_df, _):
        batches.append([row_id for (row_id,) in records(batch_df, "id")])

    monkeypatch.setattr(
        DataFrameWriter, "partitionBy", Mock(side_effect=AssertionError)
    )
    replay = TableReplay(spark.range(10), least("id", lit(5)))
    batches = []
    for _ in replay.deliveries():
        start_foreach_batch(replay.stream, output, collect_batch).awaitTermination()
    assert batches == [[0, 1, 2, 3], [4, 5, 6, 7, 8, 9]]
