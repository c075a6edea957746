"""Read and write association rules, stored as one JSON array per file."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    posexplode,
    when,
)

from tillhouse.cluster import files
from tillhouse.sources.archive import SourceFolder

RULE_FIELDS = {
    "antecedents": "array<string>",
    "consequents": "array<string>",
    "support": "double",
    "confidence": "double",
    "lift": "double",
}
UNREADABLE_FILES = "unreadable_rule_files"
INVALID_ARRAY_MESSAGE = "skipped as no complete JSON array"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule file or folder of rule files as ``file_name`` and ``content``. The path must exist."""
    folder = SourceFolder(spark, path)
    scan = spark.read.text(folder.readable_paths(), wholetext=True)
    non_empty_files = folder.named(
        scan.selectExpr("_metadata.file_path AS uri", "value")
    )
    all_files = folder.named(files.list_scanned_files(scan))
    return all_files.join(non_empty_files, "file_name", "left").selectExpr(
        "file_name", "coalesce(value, '') AS content"
    )


def _parse_array_elements() -> Column:
    # Spark's parser ignores content after the first value and accepts a single object as an array.
    # To reject these cases, parse the content both as an object field and as an array element.
    # Only whitespace can validly follow the value in both contexts.
    wrapped_in_object = concat(lit('{"elements":'), "content", lit(',"complete":true}'))
    wrapped_in_array = concat(lit("["), "content", lit("]"))
    parsed = from_json(
        wrapped_in_object,
        "elements array<string>, complete boolean",
        _STRICT_JSON_OPTIONS,
    )
    return when(
        parsed["complete"] & (json_array_length(wrapped_in_array) == 1),
        parsed["elements"],
    )


def parse_rules(rule_files: DataFrame) -> DataFrame:
    """Parse each rule into a typed row, numbered from 1 within its file. Malformed files are skipped."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in RULE_FIELDS.items())
    return (
        rule_files.select(
            "file_name", posexplode(_parse_array_elements()).alias("index", "element")
        )
        .withColumn("rule", from_json("element", schema, _STRICT_JSON_OPTIONS))
        .selectExpr("file_name", "index + 1 AS rule_no", "rule.*")
    )


def find_unreadable_files(rule_files: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each file that is not exactly one valid JSON array."""
    return rule_files.filter(_parse_array_elements().isNull()).select("file_name")


def write_rules(ranked_rules: DataFrame, path: str) -> None:
    """Collect a small set of rules and write them as one JSON array, ordered by ``rank``.

    The write is atomic: an existing file is replaced only once the new one is complete.
    """
    rules = [
        row.asDict()
        for row in ranked_rules.orderBy("rank").select(*RULE_FIELDS).collect()
    ]
    files.write_text_atomically(
        ranked_rules.sparkSession, path, json.dumps(rules, indent=2) + "\n"
    )
