"""Convert raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory.
All stages except the last preserve the input columns. Stages that remove passages update
``n_chars`` and drop documents left with only whitespace. Documents that a stage does not flag
pass through unchanged, including those with null or empty text or a null ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from tillhouse.cluster.scratch import new_scratch_folder, scratch_scope
from tillhouse.llm import bpe, decontamination, simhash, suffix_dedup, toxicity
from tillhouse.llm.columns import AliasedTable
from tillhouse.llm.learning import select_training_labels
from tillhouse.llm.queries import VOCABULARY_FILE, read_columns


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below their language's toxicity threshold, learned from the ``labels`` table."""
    labels = select_training_labels(
        read_columns(spark, sf_dir, "labels", "doc_id", "toxic"), "toxic"
    )
    aliased = AliasedTable(docs)
    flagged_df = toxicity.flag_toxic(
        aliased.revealing("doc_id", "text", "lang"), labels
    )
    return aliased.as_given(flagged_df.filter("NOT rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group. Empty texts form one group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=3, max_distance=3)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus."""
    aliased = AliasedTable(docs)
    return _drop_emptied_documents(
        aliased,
        suffix_dedup.remove_repeated_bytes(aliased.revealing("text"), min_bytes=200),
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in the ``benchmark`` table."""
    benchmark_df = read_columns(spark, sf_dir, "benchmark", "item_id", "text")
    aliased = AliasedTable(docs)
    return _drop_emptied_documents(
        aliased,
        decontamination.decontaminate(
            aliased.revealing("text"), benchmark_df, min_words=10
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, and replace ``text`` with the decoded tokens.

    Null text produces no tokens and decodes to an empty string.
    """
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    aliased = AliasedTable(docs)
    encoded_df = bpe.encode(aliased.revealing("text"), vocabulary).withColumn(
        "ids", col("token_ids")
    )
    text = col("decoded").cast("string")
    n_tokens = size("ids").cast("bigint")
    outputs = {"text": text, "n_tokens": n_tokens, "token_ids": "ids"}
    return aliased.restore(bpe.decode(encoded_df, vocabulary), outputs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared scratch storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage_fn in STAGES:
        output_dir = new_scratch_folder(spark, name)
        with scratch_scope():
            result = stage_fn(spark, docs, sf_dir)
            result.write.parquet(output_dir)
        docs = spark.read.schema(result.schema).parquet(output_dir)
    return docs


def _drop_emptied_documents(aliased: AliasedTable, cleaned_df: DataFrame) -> DataFrame:
    is_modified = size("removed") > 0
    if "n_chars" in aliased:
        length = F.length("text").cast(
            aliased.rows.schema[aliased.alias("n_chars")].dataType
        )
        cleaned_df = cleaned_df.withColumn(
            aliased.alias("n_chars"),
            when(is_modified, length).otherwise(aliased["n_chars"]),
        )
    return aliased.as_given(cleaned_df.filter(~is_modified | col("text").rlike(r"\S")))
