"""Append-only CSV logs for consumers that cannot read Parquet."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)

from wickmill.sources.folders import HadoopPath, publishing

_LINE_TERMINATOR = "\r\n"
_PARTITION_OFFSET_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class CsvLog:
    """A folder of named batches, each written at most once as UTF-8 files with CRLF line endings.

    Every file starts with the header. Lines are formatted manually because Spark's CSV writer
    would rewrite line breaks within a field.
    """

    spark: SparkSession
    path: str
    header: str

    def append(self, df: DataFrame, batch_id: int | str) -> None:
        """Write a batch with each file sorted, unless the batch already exists.

        ``df`` must contain string columns in header order.
        """
        target = f"{self.path}/batch={quote(str(batch_id), safe='')}"
        if HadoopPath(self.spark, target).exists():
            return
        line = concat_ws(",", *(_quote_field(df[name]) for name in df.columns))
        row_offset = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
        header_prefix = when(row_offset == 0, self.header + _LINE_TERMINATOR).otherwise(
            ""
        )
        sorted_df = df.sortWithinPartitions(*df.columns)
        # Spark writes a file for the first partition even if it is empty, so put a header there.
        header_df = self.spark.range(1, numPartitions=1).select(lit(self.header))
        lines = header_df.union(sorted_df.select(concat(header_prefix, line)))
        with publishing(self.spark, target) as staging_dir:
            lines.write.options(maxRecordsPerFile=0, lineSep=_LINE_TERMINATOR).text(
                staging_dir
            )

    def read(self) -> DataFrame:
        """Read all batches as string columns named after the header. Empty fields are null."""
        return self.spark.read.csv(
            self.path,
            ", ".join(f"`{name}` string" for name in self.header.split(",")),
            header=True,
            escape='"',
            multiLine=True,
            lineSep=_LINE_TERMINATOR,
            recursiveFileLookup=True,
        )


def _quote_field(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike('[,"\r\n]'), quoted).otherwise(coalesce(field, lit("")))
