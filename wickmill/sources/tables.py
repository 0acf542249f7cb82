"""Read the standard tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from wickmill.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several standard tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
