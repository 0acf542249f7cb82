from pyspark.sql.functions import spark_partition_id

from tests.builders import records, write_parquet_table
from tests.llm.corpus import generate_text
from wickmill.llm.tables import TABLE_SCHEMAS, read_corpus_table


def test_single_file_is_repartitioned_and_multiple_files_are_not_shuffled(
    spark, tmp_path, capsys
):
    rows = [(n, generate_text(500, n, "bb")) for n in range(600)]
    write_parquet_table(
        tmp_path / "documents.parquet", TABLE_SCHEMAS["documents"], rows
    )
    docs_df = read_corpus_table(spark, str(tmp_path), "documents")
    assert records(docs_df, "doc_id", "text") == rows
    num_partitions = docs_df.select(spark_partition_id()).distinct().count()
    assert num_partitions >= min(2, spark.sparkContext.defaultParallelism)

    docs_df.repartition(2).write.parquet(str(tmp_path / "parts" / "documents.parquet"))
    read_corpus_table(spark, str(tmp_path / "parts"), "documents").explain()
    assert "Exchange" not in capsys.readouterr().out
