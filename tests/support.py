"""Test helpers for building input data, collecting Spark metrics and comparing results."""

import math
from collections import namedtuple
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.cluster.scratch import stage
from tillhouse.operators.cleaning import filter_valid_sales
from tillhouse.operators.sales import LineSales
from tillhouse.sources.tables import SCHEMAS

Work = namedtuple("Work", "read shuffled")

CSV_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

_LINE_TYPES = {
    "invoice_no": pa.string(),
    "stock_code": pa.string(),
    "description": pa.string(),
    "quantity": pa.int32(),
    "invoice_date": pa.timestamp("us"),
    "unit_price": pa.decimal128(18, 4),
    "customer_id": pa.int64(),
    "country": pa.string(),
}
ARROW_TYPES = {
    "invoice_lines": {"src_order": pa.int64(), **_LINE_TYPES},
    "invoice_updates": {
        "line_id": pa.int64(),
        "received_at": pa.timestamp("us"),
        **_LINE_TYPES,
    },
    "export_files": {"file_name": pa.string(), "content": pa.binary()},
    "rule_files": {"file_name": pa.string(), "content": pa.string()},
    "segment_labels": {"customer_id": pa.int64(), "segment_label": pa.string()},
    "customer_lookups": {
        "request_id": pa.int64(),
        "requested_at": pa.timestamp("us"),
        "typed_id": pa.string(),
    },
}


def make_invoice_line(
    invoice="1",
    code="A",
    quantity=1,
    price="1",
    customer=1,
    day="2024-01-01",
    **columns,
):
    """Build an invoice line, by default a valid sale with the stock code as its description."""
    return {
        "invoice_no": invoice,
        "stock_code": code,
        "description": str(code),
        "quantity": quantity,
        "invoice_date": day and datetime.fromisoformat(str(day)),
        "unit_price": price and Decimal(price),
        "customer_id": customer,
        "country": "United Kingdom",
        **columns,
    }


def update(line_id, received, *args, **columns):
    """Build a record for the ``invoice_updates`` feed."""
    return {
        "line_id": line_id,
        "received_at": datetime.fromisoformat(received),
        **make_invoice_line(*args, **columns),
    }


def create_arrow_table(table_name, rows):
    """Build an Arrow input table. For invoice lines, ``src_order`` defaults to the row index."""
    if table_name == "invoice_lines":
        rows = [{"src_order": index, **row} for index, row in enumerate(rows)]
    records = [
        row if isinstance(row, dict) else dict(zip(ARROW_TYPES[table_name], row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(ARROW_TYPES[table_name]))


def create_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def create_valid_sales_df(spark, lines):
    return filter_valid_sales(create_input_df(spark, "invoice_lines", lines))


def create_line_sales(spark, lines):
    return LineSales(create_valid_sales_df(spark, lines))


def make_basket_lines(baskets, **columns):
    """Build invoice lines with one invoice per basket and one line per item."""
    return [
        make_invoice_line(str(i), item, **columns)
        for i, basket in enumerate(baskets)
        for item in basket
    ]


def write_tables(data_dir, **rows_by_table):
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in ARROW_TYPES:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def run_duckdb_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    for name in ARROW_TYPES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


@contextmanager
def recorded_plans(spark):
    """Capture the physical plan of every query run in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_last_execution_id():
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(0).collect()
    plans, baseline_id = [], get_last_execution_id()
    yield plans
    executions = (
        status_store.execution(i)
        for i in range(baseline_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def measure_row_metrics(spark, action):
    """Run ``action`` and return its total input and shuffle write record counts."""
    stages = _collect_stage_metrics(spark, action)
    return Work(
        sum(s.inputRecords() for s in stages),
        sum(s.shuffleWriteRecords() for s in stages),
    )


def measure_max_task_shuffle_rows(spark, action):
    """Run ``action`` and return the maximum number of shuffle records read by a single task."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    stages = [
        stage
        for stage in _collect_stage_metrics(spark, action)
        if stage.shuffleReadRecords()
    ]
    task_lists = [
        status_store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        for stage in stages
    ]
    tasks = [
        task_list.apply(index)
        for task_list in task_lists
        for index in range(task_list.size())
    ]
    return max(
        task.taskMetrics().get().shuffleReadMetrics().recordsRead() for task in tasks
    )


def generate_stored_sales(spark, num_rows, **columns):
    """Generate and stage synthetic sales. ``columns`` overrides the defaults with SQL expressions over ``id``."""
    default_exprs = {
        "src_order": "id",
        "invoice_no": "'1'",
        "stock_code": "'A'",
        "description": "'MUG'",
        "quantity": "1",
        "invoice_date": "timestamp_ntz'2024-01-01'",
        "unit_price": "CAST(1 AS DECIMAL(18,4))",
        "customer_id": "1L",
        "country": "'Spain'",
    }
    select_exprs = (
        f"{expr} AS {name}" for name, expr in (default_exprs | columns).items()
    )
    return filter_valid_sales(
        stage(spark.range(0, num_rows, 1, 2).selectExpr(*select_exprs))
    )


def _collect_stage_metrics(spark, action):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def _sort_key(row):
    reprs = [
        repr(value.normalize() if isinstance(value, Decimal) else value)
        for value in row
    ]
    float_mask = [isinstance(value, float) for value in row]
    return (
        [
            text
            for text, is_float, value in zip(reprs, float_mask, row)
            if not is_float and value is not None
        ],
        [value is None for value in row],
        [value for value, is_float in zip(row, float_mask) if is_float],
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = collect_tuples(actual) if hasattr(actual, "collect") else actual
    expected = list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
