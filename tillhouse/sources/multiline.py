"""Assemble CSV records with line breaks in quoted values, without reading a whole file in one task.

A file block may start inside a quoted value, which cannot be determined from the block alone. Each block
is therefore parsed under both initial quote states, and one summary row per block resolves the actual state
(Ge et al., "Speculative distributed CSV data parsing for big data analytics", 2019).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.cluster import grouping
from tillhouse.cluster.distribution import lookup
from tillhouse.cluster.scratch import stage

# Pickle this module by value so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: SQL predicate for a raw line that is empty or contains only spaces.
IS_BLANK = r"ltrim(value) IN ('', '\r')"
_OPEN_QUOTED_VALUE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_VALUE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_VALUE_PATTERN}\z'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_VALUE_PATTERN}"?)?+[^,\n]*+'
#: Possible states at the start of a line or block: outside or inside a quoted value.
_INITIAL_QUOTE_STATES = {"outside": False, "inside": True}


def split_records(text: Column) -> Column:
    """Split a file's text on the same record boundaries as ``assemble_records``, removing line terminators."""
    records = regexp_extract_all(
        text, lit(rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\n?"), 0
    )
    return transform(records, lambda record: regexp_replace(record, r"\r?\n\n?\z", ""))


def close_unterminated_quote(record: Column) -> Column:
    """Append a closing quote if the last value lacks one, so its commas are not treated as delimiters."""
    is_unterminated = record.contains('"') & record.rlike(_ENDS_IN_QUOTES_PATTERN)
    return when(is_unterminated, concat(record, lit('"'))).otherwise(record)


def assemble_records(raw_lines: DataFrame) -> DataFrame:
    """Assemble records from raw lines (``uri``, ``block``, ``file_size``, ``value``) given in scan order.

    Records keep the input columns and take the block and ``scan_id`` of their first line. ``line_id``
    is consecutive within a block and null for blank records. The input is scanned once, and only
    lines belonging to multiline records are shuffled.

    A quote opens a value only at the start of a field, so a mid-field quote, as in ``7" TIN``, merges no lines.
    An unterminated quoted value extends to the end of its file.
    """
    lines = stage(_with_quote_states(raw_lines), codec="zstd")
    resolved_state_sql = "if(starts_inside, {0}_from_inside, {0}_from_outside)".format
    block_states = _resolve_block_states(lines)
    resolved_lines = lookup(
        lines,
        block_states,
        ["uri", "block"],
        counts="size",
        task_rows=grouping.TASK_ROWS,
    ).withColumns(
        {
            "line_id": expr(f"scan_id - {resolved_state_sql('skipped')}"),
            "is_part": expr(
                f"{resolved_state_sql('continues')} OR {resolved_state_sql('open')}"
            ),
        }
    )
    record_start = expr("if(line_id < first_id, earlier_head, struct(block, line_id))")
    fragments = resolved_lines.filter("is_part").select(
        "uri",
        record_start["block"].alias("block"),
        "file_size",
        record_start["line_id"].alias("line_id"),
        struct("block", "scan_id", "value").alias("part"),
    )
    record_keys = ["uri", "block", "file_size", "line_id"]
    multiline_records = grouping.aggregate_high_cardinality(
        fragments, record_keys, sort_array(collect_list("part")).alias("parts")
    ).selectExpr(
        *record_keys,
        "parts[0].scan_id AS scan_id",
        r"array_join(parts.value, '\n') AS value",
    )
    single_line_records = resolved_lines.filter("NOT is_part").withColumn(
        "line_id", expr(f"if({IS_BLANK}, NULL, line_id)")
    )
    return single_line_records.select(*multiline_records.columns).union(
        stage(multiline_records, codec="zstd")
    )


def _with_quote_states(raw_lines: DataFrame) -> DataFrame:
    """Flag whether each line ``continues`` a quoted value or leaves one ``open``, for both initial block states.

    ``skipped`` is the running count of lines in the block that do not start a record, so
    ``scan_id - skipped`` is constant within a record and increases by one for the next.
    """
    has_quote = col("value").contains('"')
    lines = raw_lines.select(
        "uri",
        "block",
        "file_size",
        col("value").cast("binary"),
        monotonically_increasing_id().alias("scan_id"),
        expr(IS_BLANK).alias("blank"),
        (has_quote & col("value").rlike(_ENDS_IN_QUOTES_PATTERN)).alias("outside"),
        (~has_quote | concat(lit('"'), "value").rlike(_ENDS_IN_QUOTES_PATTERN)).alias(
            "inside"
        ),
    )
    state_fields_ddl = "continues_from_{0} boolean, open_from_{0} boolean, skipped_from_{0} bigint".format
    schema = ", ".join(
        [
            lines.drop("blank", *_INITIAL_QUOTE_STATES).schema.toDDL(),
            *map(state_fields_ddl, _INITIAL_QUOTE_STATES),
        ]
    )
    return lines.mapInArrow(_track_quote_states, schema).withColumn(
        "value", col("value").cast("string")
    )


def _track_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Track both quote states during the scan, avoiding the shuffle and sort of a window function."""
    current_block, running_states = None, {}
    for batch in _split_batches_by_block(batches):
        if current_block != (
            block := (batch["uri"][0].as_py(), batch["block"][0].as_py())
        ):
            current_block = block
            running_states = {
                initial_state: (is_open, 0)
                for initial_state, is_open in _INITIAL_QUOTE_STATES.items()
            }
        is_blank, open_from_outside, open_from_inside = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("blank", *_INITIAL_QUOTE_STATES)
        )
        # Same logic as ``_compose_transitions``, with one transition per line.
        flip_parity = np.logical_xor.accumulate(open_from_outside & ~open_from_inside)
        last_reset_index = np.maximum.accumulate(
            np.where(open_from_outside == open_from_inside, np.arange(len(batch)), -1)
        )
        output_batch = batch.drop_columns(["blank", *_INITIAL_QUOTE_STATES])
        for initial_state, (was_open, previous_skipped) in running_states.items():
            is_open = (
                np.where(
                    last_reset_index < 0,
                    was_open,
                    (open_from_outside ^ flip_parity)[last_reset_index],
                )
                ^ flip_parity
            )
            is_continuation = np.append(was_open, is_open[:-1])
            skipped_counts = previous_skipped + np.cumsum(
                is_continuation | is_blank, dtype=np.int64
            )
            running_states[initial_state] = is_open[-1], skipped_counts[-1]
            for name, values in (
                ("continues", is_continuation),
                ("open", is_open),
                ("skipped", skipped_counts),
            ):
                output_batch = output_batch.append_column(
                    f"{name}_from_{initial_state}", pa.array(values)
                )
        yield output_batch


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        is_new_block = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("uri", "block")
            )
        )
        boundaries = np.flatnonzero(is_new_block.to_numpy(zero_copy_only=False)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield batch[start:end]


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state (``starts_inside``), ``first_id`` and line count (``size``).

    ``earlier_head`` holds the block and ``line_id`` of the last record that starts before this block.
    """
    blocks = lines.groupBy("uri", "block").agg(
        count("*").alias("size"),
        F.min("scan_id").alias("first_id"),
        *(
            max_by(f"open_from_{initial_state}", "scan_id").alias(
                f"open_from_{initial_state}"
            )
            for initial_state in _INITIAL_QUOTE_STATES
        ),
        *(
            expr(
                f"max(scan_id - skipped_from_{initial_state}) AS last_from_{initial_state}"
            )
            for initial_state in _INITIAL_QUOTE_STATES
        ),
    )
    file_window = Window.partitionBy("uri").orderBy("block")
    last_record_start = when(
        col("line_id") >= col("first_id"), struct("block", "line_id")
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_record_start = last(last_record_start, ignorenulls=True).over(
        preceding_window
    )
    return (
        _compose_transitions(blocks, file_window)
        .withColumn(
            "starts_inside", lag("open_from_outside", default=False).over(file_window)
        )
        .withColumn(
            "line_id", expr("if(starts_inside, last_from_inside, last_from_outside)")
        )
        .select(
            "uri",
            "block",
            "size",
            "first_id",
            "starts_inside",
            previous_record_start.alias("earlier_head"),
        )
    )


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions cumulatively over ``window``, for both initial states.

    A transition preserves the state, flips it, or resets it to a fixed value. The result is the latest
    reset value (or the initial state if there is none) with all subsequent flips applied.
    """
    open_from_outside, open_from_inside = (
        col(f"open_from_{initial_state}") for initial_state in _INITIAL_QUOTE_STATES
    )
    reset_parity = when(
        open_from_outside == open_from_inside,
        open_from_outside.cast("int") + col("flips"),
    )
    with_flip_counts = transitions.withColumn(
        "flips", count_if(open_from_outside & ~open_from_inside).over(window)
    )
    state_columns = {
        f"open_from_{initial_state}": (
            coalesce("last_set", lit(int(is_open))) + col("flips")
        )
        % 2
        == 1
        for initial_state, is_open in _INITIAL_QUOTE_STATES.items()
    }
    last_reset_parity = last(reset_parity, ignorenulls=True).over(window)
    return (
        with_flip_counts.withColumn("last_set", last_reset_parity)
        .withColumns(state_columns)
        .drop("flips", "last_set")
    )
