"""Conform DataFrames to a declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Apply a DDL schema like ``DataFrame.to``, but use a plain select if the types already match.

    ``to`` rebuilds every struct in an array even when the types match, and does so without codegen.
    """
    target_schema = StructType.fromDDL(schema)
    actual_types = dict(df.dtypes)
    if all(
        actual_types.get(field.name) == field.dataType.simpleString()
        for field in target_schema
    ):
        return df.select(
            *("`" + name.replace("`", "``") + "`" for name in target_schema.names)
        )
    return df.to(target_schema)
