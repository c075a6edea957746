"""Predefined reports built on the corpus operators. Each takes a SparkSession and a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url). Where an operator returns full texts, the report returns counts and digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from tillhouse.llm import (
    bpe,
    decontamination,
    neighbours,
    quality,
    sharding,
    simhash,
    substrings,
    suffix_dedup,
    toxicity,
    url_filter,
)
from tillhouse.llm.columns import AliasedTable, utf8
from tillhouse.llm.learning import is_held_out, select_training_labels
from tillhouse.llm.url_filter import ALLOW, BLOCK

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: The verdict, host and path of each rule.
URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def read_columns(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns from a Parquet table in the data directory."""
    aliased = AliasedTable(spark.read.parquet(f"{data_dir}/{table}.parquet"))
    return aliased.rows.select(*(aliased[name].alias(name) for name in columns))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class at 0.5, and verdict at its language's threshold."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    labels = select_training_labels(
        read_columns(spark, data_dir, "labels", "doc_id", "toxic"), "toxic"
    )
    flagged = toxicity.flag_toxic(docs, labels, keep_text=False)
    return flagged.select(*_prediction_columns(0.5), "threshold", "rejected")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE, tokenizer_dir)
    encoded = bpe.encode(
        _read_documents(spark, data_dir), vocabulary, packed=True
    ).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
    )
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours among all embeddings for each one whose id is a multiple of 50."""
    embeddings = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word windows and return each document's removed word count and remaining text digest."""
    normalised_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    deduplicated = substrings.remove_repeated_windows(
        _read_documents(spark, data_dir), window=13
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id among its near duplicates."""
    settings = simhash.SimHashSettings(shingle_words=3, max_distance=3)
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir), settings)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 200+ bytes and return each document's removed byte count and remaining text digest."""
    return suffix_dedup.remove_repeated_bytes(
        _read_documents(spark, data_dir), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight random shards, balanced by row count.

    ``size`` is the text's byte length plus one for a separator. A random shuffle has no stable shard key,
    so ``grown_shard`` (the shard a row would move to if one were added) is always null.
    """
    return sharding.shuffle_into_shards(
        _read_documents(spark, data_dir), shards=8
    ).select(
        "doc_id",
        expr("coalesce(octet_length(text), 0) + 1L AS size"),
        crc32(utf8(coalesce("text", lit("")))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL. URLs that match no rule are allowed."""
    pages = read_columns(spark, data_dir, "pages", "page_id", "url")
    return url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted class at 0.3, training on positive labels only."""
    labels = select_training_labels(
        read_columns(spark, data_dir, "labels", "doc_id", "quality"), "quality"
    )
    result = quality.score_quality(
        _read_documents(spark, data_dir), labels.filter("label = 1"), keep_text=False
    )
    return result.rows.select(*_prediction_columns(0.3))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count, with the count and digest of the matching item ids."""
    benchmark = read_columns(spark, data_dir, "benchmark", "item_id", "text")
    return decontamination.decontaminate(
        _read_documents(spark, data_dir), benchmark, min_words=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_columns(spark, data_dir, "documents", "doc_id", "text")


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
