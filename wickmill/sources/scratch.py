"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wickmill.sources.folders import HadoopPath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickmill-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint directory, deleted when the application exits."""
    folder = _create_temp_dir(spark)
    folder.file_system.deleteOnExit(folder.location)
    return folder.path


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write the rows to a scratch table once and return a DataFrame that reads it.

    This truncates the lineage and gives the optimizer accurate size statistics: a join broadcasts
    the table only if it is small, and otherwise reshuffles it, which lets Spark split skewed keys.
    """
    spark = rows.sparkSession
    return _write_and_read_back(rows, create_scratch_dir(spark), spark, *partition_by)


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the table with ``spark`` and delete it on block exit."""
    folder = _create_temp_dir(spark)
    try:
        yield _write_and_read_back(rows, folder.path, spark)
    finally:
        folder.file_system.delete(folder.location, True)


def _create_temp_dir(spark: SparkSession) -> HadoopPath:
    folder = HadoopPath(
        spark, f"{get_checkpoint_dir(spark)}/wickmill-{uuid.uuid4().hex}"
    )
    folder.create()
    return folder


def _write_and_read_back(
    rows: DataFrame, folder: str, spark: SparkSession, *partition_by: str
) -> DataFrame:
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    output_df.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")
