import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm import blocks


def create_keyed_blocks(spark):
    """Create 3,000 rows in 60 blocks. A third have key 0; keys 1 and 2 each occur twice, far apart."""
    df = spark.range(0, 3000, 1, 3).selectExpr(
        "if(id % 3 = 0, 0, id % 2997) AS key", "repeat('x', 36) AS text"
    )
    return blocks.partition_into_blocks(df, "text", 5000)


def test_blocks_are_bounded_with_one_file_per_task_and_no_persistent_table(spark):
    keyed_blocks = create_keyed_blocks(spark)
    assert (keyed_blocks.size, len(keyed_blocks.rows.inputFiles())) == (60, 3)
    assert (
        keyed_blocks.rows.groupBy("block").count().agg(F.max("count")).first()[0] == 50
    )
    assert keyed_blocks.rows.select("row").distinct().count() == 3000
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_responses_are_unchanged_after_shuffle_output_loss(wide_spark, monkeypatch):
    def get_keys(block):
        return block["key"].to_numpy()

    def select_duplicates(block, responses):
        return block.filter(
            pa.array(blocks.is_duplicate_key(get_keys(block), responses, 60))
        )

    monkeypatch.setattr(blocks, "FAN_OUT", 8)
    keyed_blocks = create_keyed_blocks(wide_spark)
    responses = blocks.find_duplicate_keys(keyed_blocks, get_keys)
    duplicates_df = blocks.map_with_responses(
        keyed_blocks.rows,
        responses,
        select_duplicates,
        StructType.fromDDL("key bigint"),
    )
    expected = [0] * 1000 + [1, 1, 2, 2]
    assert sorted(row.key for row in duplicates_df.collect()) == expected

    spark_env = wide_spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(row.key for row in duplicates_df.collect()) == expected
