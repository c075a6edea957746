"""URL allowlists and blocklists, implemented as a sort-merge range join using only DataFrame operations.

With its labels reversed, a host is a prefix of all its subdomains, and all keys with a given prefix
form one interval in sort order. These intervals are either nested or disjoint. A sweep over the sorted
rules and URLs pushes a rule where its interval starts and pops it where it ends, so the stack holds
exactly the rules that match the current URL. One sweep matches hosts and a second matches the paths
under each matched host. Neither side has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate
from operator import xor
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    expr,
    instr,
    left,
    lit,
    make_valid_utf8,
    regexp_extract,
    reverse,
    spark_partition_id,
    split,
    struct,
    translate,
    when,
)

from tillhouse.cluster.distribution import (
    count_rows_per_key,
    lookup,
    get_shuffle_partitions,
)
from tillhouse.cluster.scratch import stage
from tillhouse.functions.literals import number_array, text_array
from tillhouse.llm.columns import AliasedTable

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ADDRESS_COLUMNS = ["host", "path"]


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (``verdict``, ``host``, ``path``) tuples. Prefer files for long lists."""
    rules_array = array(*map(text_array, rules)).cast("array<array<string>>")
    exploded = spark.range(0, 1, 1, 1).select(explode(rules_array).alias("rule"))
    return exploded.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule``, and its ``verdict``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and
    includes any port or user name. The path continues up to ``?`` or ``#``. Both are empty if the URL
    is null or has no ``://``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all subdomains
    when its path is a prefix of the URL's. The longest rule (host plus path) takes precedence, then the
    longer host, then ``block``. With no match, ``rule`` is null and the verdict is ``default``. A null
    rule path matches every path; rules with a null host or an unknown verdict are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW!r} or {BLOCK!r}, got {default!r}")
    aliased = AliasedTable(pages)
    host, path = (
        regexp_extract(_sanitize_text(aliased[url_column]), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = aliased.rows.withColumns({"host": _ascii_lower(host), "path": path})
    address_counts = stage(count_rows_per_key(parsed, _ADDRESS_COLUMNS))
    verdicts = _resolve_matching_rules(
        address_counts.select(*_ADDRESS_COLUMNS), _normalize_rules(rules)
    )
    outputs = {
        "host": "host",
        "path": "path",
        "rule": "rule",
        "verdict": coalesce("verdict", lit(default)),
    }
    return aliased.restore(
        lookup(parsed, stage(verdicts), _ADDRESS_COLUMNS, "left", address_counts),
        outputs,
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by normalized ``host`` and ``path``, setting ``flag`` if any of them blocks."""
    aliased = AliasedTable(rules)
    valid_rules = aliased.rows.filter(
        aliased["host"].isNotNull() & aliased["verdict"].isin(ALLOW, BLOCK)
    )
    grouped = valid_rules.groupBy(
        _ascii_lower(_sanitize_text(aliased["host"])).alias("host"),
        _sanitize_text(aliased["path"]).alias("path"),
    )
    return stage(grouped.agg(bool_or(aliased["verdict"] == BLOCK).alias("flag")))


def _resolve_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each address with a match."""
    host_key = concat(_reverse_host_labels(col("host")), lit("."))
    host_prefixes = rules.select(
        host_key.alias("key"), lit(False).alias("flag")
    ).distinct()
    host_matches = _match_prefixes(host_prefixes, addresses.withColumn("key", host_key))

    # Hosts contain no slashes, so one host's keys are never prefixes of another's.
    path_key = concat("prefix", lit("/"), "path").alias("key")
    path_matches = _match_prefixes(
        rules.withColumn("prefix", host_key).select(path_key, "flag"),
        stage(host_matches.select(*_ADDRESS_COLUMNS, path_key)),
    )
    precedence = struct(
        F.length("prefix"), instr("prefix", "/").alias("slash"), "prefix", "flag"
    )
    best_matches = (
        path_matches.groupBy(*_ADDRESS_COLUMNS)
        .agg(F.max(precedence).alias("best"))
        .select(*_ADDRESS_COLUMNS, "best.*")
    )
    rule = concat(
        _reverse_host_labels(expr("left(prefix, slash - 2)")),
        expr("substr(prefix, slash + 1)"),
    )
    verdict = when(col("flag"), BLOCK).otherwise(ALLOW)
    return best_matches.select(
        *_ADDRESS_COLUMNS, rule.alias("rule"), verdict.alias("verdict")
    )


def _match_prefixes(prefixes: DataFrame, probes: DataFrame) -> DataFrame:
    """Join each probe to every ``prefix`` of its ``key``, with its ``flag``. Prefixes must be distinct.

    Every stack entry is a prefix of the current key, so its length identifies it. The stack is
    therefore stored as a bitset with two bits per distinct length, one for presence and one for the
    flag; pushes and pops both toggle them. This allows the sorted events to be range-partitioned evenly,
    with each partition starting from the cumulative XOR of the preceding partitions.
    """
    n_partitions = get_shuffle_partitions(probes.sparkSession)
    lengths = sorted(
        length for (length,) in prefixes.select(F.length("key")).distinct().collect()
    ) or [0]
    stack_columns = [f"stack{word}" for word in range((len(lengths) + 31) // 32)]
    level = array_position(number_array(lengths), F.length("key")) - 1
    # 0xFF never occurs in UTF-8, so prefix + 0xFF sorts after every key that starts with the prefix.
    boundary_events = prefixes.withColumn("level", level).selectExpr(
        "explode(array(binary(key), concat(binary(key), X'FF'))) AS key",
        *(
            f"if(level div 32 = {word}, shiftleft(if(flag, 3L, 1L), int(level % 32 * 2)), 0L) AS {name}"
            for word, name in enumerate(stack_columns)
        ),
    )
    probe_events = probes.withColumns(
        {"key": col("key").cast("binary"), **dict.fromkeys(stack_columns, lit(0))}
    )

    # A push has a null address, so it sorts before probes with the same key, which are partitioned by address.
    sort_columns = ["key", *_ADDRESS_COLUMNS]
    events = boundary_events.unionByName(
        probe_events, allowMissingColumns=True
    ).repartitionByRange(n_partitions, *sort_columns)
    # Spark picks range boundaries by sampling, so stage the events to keep them stable across both reads.
    events = stage(events.withColumn("range", spark_partition_id()))
    partition_xors = events.groupBy("range").agg(
        *(bit_xor(name).alias(name) for name in stack_columns)
    )
    xor_by_partition = {row["range"]: row for row in partition_xors.collect()}

    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    stack_words = []
    for name in stack_columns:
        xor_masks = (
            xor_by_partition[partition][name] if partition in xor_by_partition else 0
            for partition in range(n_partitions)
        )
        initial_state = number_array(accumulate(xor_masks, xor, initial=0))[
            col("range")
        ]
        stack_words.append(initial_state.bitwiseXOR(bit_xor(name).over(running_window)))
    events_with_stack = events.repartitionById(n_partitions, "range").withColumn(
        "stack", array(*stack_words)
    )

    bit_test_sql = "getbit(stack[level div 32], level % 32 * 2 + {}) = 1".format
    active_levels = expr(
        f"filter(sequence(0, {len(lengths) - 1}), level -> {bit_test_sql(0)})"
    )
    matches = events_with_stack.filter("host IS NOT NULL").withColumn(
        "level", explode(active_levels)
    )
    prefix = left(
        col("key").cast("string"), number_array(lengths)[col("level")].cast("int")
    )
    return matches.select(
        *_ADDRESS_COLUMNS, prefix.alias("prefix"), expr(bit_test_sql(1)).alias("flag")
    )


def _sanitize_text(value: Column) -> Column:
    return coalesce(make_valid_utf8(value.cast("string")), lit(""))


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _reverse_host_labels(host: Column) -> Column:
    return array_join(reverse(split(host, r"\.")), ".")
