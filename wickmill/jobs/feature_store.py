"""Jobs that store training features and keep them in sync with the stored bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wickmill.jobs.prices import bar_table
from wickmill.operators.bars import BAR_KEY, has_usable_values, get_usable_bars
from wickmill.operators.features import (
    FULL28,
    FULL28_SCHEMA,
    feature_rows,
    is_complete,
    with_features,
)
from wickmill.operators.sizing import repartition_by_symbol
from wickmill.schemas import OHLCV_COLUMNS
from wickmill.sources.stores import KeyedTable, SnapshotTable


def store_features(
    bars: DataFrame, output: str, features: Sequence[str] = FULL28
) -> DataFrame:
    """Compute training features for all symbols, store them and return the stored rows.

    Writes ``feature_set``, whose current version holds ``rows`` and the ordered ``feature_list``.
    """
    spark = bars.sparkSession
    rows = feature_rows(get_usable_bars(bars), features)
    feature_list = spark.range(1, numPartitions=1).select(
        lit(list(features)).alias("features")
    )
    snapshot = SnapshotTable(spark, f"{output}/feature_set")
    with snapshot.next_version() as version_dir:
        rows.write.parquet(f"{version_dir}/rows")
        feature_list.write.json(f"{version_dir}/feature_list")
    return spark.read.schema(rows.schema).parquet(f"{snapshot.current()}/rows")


def update_features(spark: SparkSession, output: str) -> DataFrame:
    """Incrementally update the ``features`` table from ``bars`` and return its complete rows.

    The table's version is the last ``bars`` version processed, so a rerun resumes from there.
    A changed bar affects all later features of its symbol, and only those rows are written.
    Incomplete rows are stored too, so that a correction can invalidate an existing row. If the
    change history since the processed version has expired, all features are recomputed.
    """
    bars = bar_table(spark, output)
    table = KeyedTable(
        spark, f"{output}/features", FULL28_SCHEMA, BAR_KEY, bulky=True, onward=True
    )
    processed_version = table.version()
    target_version = bars.version()
    if processed_version < target_version:
        if not bars.reaches_back_to(processed_version):
            rows = with_features(
                repartition_by_symbol(_filter_usable_bars(bars.read(target_version)))
            )
        else:
            changed_bars = bars.written_after(processed_version).where("altered")
            start_dates = changed_bars.groupBy("symbol").agg(
                F.min("date").alias("since")
            )
            affected_bars = repartition_by_symbol(
                _filter_usable_bars(bars.near(start_dates, target_version)).join(
                    start_dates, "symbol"
                )
            )
            rows = with_features(affected_bars).where(col("date") >= col("since"))
        table.upsert(rows, target_version)
    return table.read().where(is_complete(FULL28))


def _filter_usable_bars(deduplicated_bars: DataFrame) -> DataFrame:
    return deduplicated_bars.where(has_usable_values()).select(*BAR_KEY, *OHLCV_COLUMNS)
