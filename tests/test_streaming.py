"""Streams fed in shuffled batches, restarted for each and crashed twice, must match their SQL."""

import random
from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import generate_edge_case_rows
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    make_basket_lines,
    create_valid_sales_df,
    create_input_df,
    make_invoice_line,
    recorded_plans,
    collect_tuples,
    run_duckdb_sql,
    update,
    write_tables,
)
from tillhouse.cluster import files, scratch
from tillhouse.operators import reports
from tillhouse.queries import ingest_sql, streams, streams_sql
from tillhouse.queries.common import cast_decimals_to_double
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import create_local_dataframe, stream_table
from tillhouse.streaming import countries, csv_files, invoices, pairs, segments, totals
from tillhouse.streaming import tables as stream_tables
from tillhouse.streaming.sink import STATE_SETTINGS, StreamJob


@pytest.fixture(scope="module")
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def write_input_file(folder, table, rows):
    """Let one more file of a table arrive."""
    landing = folder / f"{table}.parquet"
    landing.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        landing / f"{len(list(landing.iterdir()))}.parquet",
    )


def run_with_injected_failure(monkeypatch, run, after_publishing):
    """Run a stream and let it die just before, or just after, it publishes a batch."""
    publish = files.create_whole

    def die(*arguments):
        if after_publishing:
            publish(*arguments)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(files, "create_whole", die)
        run()


@pytest.mark.parametrize(
    "query, table, sql",
    [
        pytest.param(query, table, sql, id=query.__name__)
        for query, table, sql in [
            (streams.stream_daily_revenue, "invoice_lines", streams_sql.DAILY_TOTALS),
            (
                streams.stream_customer_rfm,
                "invoice_lines",
                streams_sql.CUSTOMER_METRICS,
            ),
            (
                streams.stream_top_products,
                "invoice_lines",
                streams_sql.TOP_PRODUCTS_PER_WINDOW,
            ),
            (streams.stream_product_pairs, "invoice_lines", streams_sql.PRODUCT_PAIRS),
            (
                streams.stream_route_late_lines,
                "invoice_updates",
                streams_sql.ROUTED_LINES,
            ),
            (
                streams.stream_upsert_invoices,
                "invoice_updates",
                streams_sql.CURRENT_INVOICES,
            ),
            (
                streams.stream_revenue_by_country,
                "invoice_updates",
                streams_sql.UPDATED_COUNTRY_REVENUE,
            ),
        ]
    ],
)
def test_batches_and_crashes_change_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, query, table, sql
):
    monkeypatch.setattr(stream_tables, "MOST_FOLDERS", 3)
    tables = generate_edge_case_rows()
    rows = tables[table]
    random.Random(0).shuffle(rows)
    if table == "invoice_updates":
        write_input_file(tmp_path, "invoice_lines", tables["invoice_lines"])

    def run():
        return query(spark, str(tmp_path), str(tmp_path / "output"))

    for batch in range(4):
        write_input_file(tmp_path, table, rows[batch::4])
        if batch in (1, 2):
            run_with_injected_failure(monkeypatch, run, after_publishing=batch == 2)
        result = run()
    assert_same_rows(result, run_duckdb_sql(awkward_dir, sql)[1])


def test_each_arriving_file_is_loaded_once(spark, tmp_path, monkeypatch):
    archive = [
        (name, content)
        for name, content in generate_edge_case_rows()["export_files"]
        if "/" not in name
    ]
    landing = tmp_path / "landing"
    landing.mkdir()

    def run():
        store = TableStore(spark, str(tmp_path / "output"))
        csv_files.ingest_new_files(str(landing), store).catch_up()
        return cast_decimals_to_double(csv_files.summarize_loaded_files(store))

    assert run().isEmpty()
    for batch in range(2):
        for name, content in archive[batch::2]:
            (landing / name).write_bytes(content)
        run_with_injected_failure(monkeypatch, run, after_publishing=batch == 0)
        result = run()
    data_dir = write_tables(tmp_path, export_files=archive)
    assert_same_rows(result, run_duckdb_sql(data_dir, streams_sql.LOADED_FILES)[1])
    sales = csv_files.get_loaded_sales(TableStore(spark, str(tmp_path / "output")))
    assert_same_rows(
        cast_decimals_to_double(reports.load_stats(sales)),
        run_duckdb_sql(data_dir, ingest_sql.LOAD_WAREHOUSE)[1],
    )


def test_the_ready_made_file_stream_resumes_after_a_crash(spark, tmp_path, monkeypatch):
    def run():
        return streams.stream_load_export_files(
            spark, str(tmp_path), str(tmp_path / "output")
        )

    archive = generate_edge_case_rows()["export_files"]
    for delivered in (archive[:3], archive):
        write_tables(tmp_path, export_files=delivered)
        run_with_injected_failure(
            monkeypatch, run, after_publishing=delivered is archive
        )
        result = run()
    assert_same_rows(result, run_duckdb_sql(str(tmp_path), streams_sql.LOADED_FILES)[1])
    assert TableStore(spark, str(tmp_path / "output")).last_batch == 1


def test_forty_batches_leave_few_folders_no_scratch_and_a_table_that_can_be_skipped(
    spark, tmp_path
):
    def append(change, batch):
        history.append(
            change, scratch.stage(scratch.materialize(batch.select("invoice_no")))
        )

    history = stream_tables.GrowingTable("history", looked_up_by="invoice_no")
    store = TableStore(spark, str(tmp_path / "store"), kept_versions=2)
    for batch in range(40):
        write_input_file(
            tmp_path,
            "invoice_lines",
            [
                make_invoice_line(str(10_000 + 100 * batch + number))
                for number in range(5)
            ],
        )
    scratch_before = files.list_names(spark, scratch.get_shared_folder(spark))
    backlog = stream_table(spark, str(tmp_path), "invoice_lines", files_per_batch=1)
    StreamJob(backlog, store, append, "append").catch_up()

    assert (
        store.last_batch == 39
        and history.read(store).distinct().count() == history.read(store).count() == 200
    )
    assert set(files.list_names(spark, scratch.get_shared_folder(spark))) <= set(
        scratch_before
    )
    assert len(files.list_names(spark, f"{store.root}/history")) == 7
    asked = create_local_dataframe(spark, [["10003"], ["10004"]], "invoice_no string")
    assert_same_rows(history.read(store, among=asked), collect_tuples(asked))
    assert (
        len(history.near(store, asked).inputFiles())
        <= len(history.read(store).inputFiles()) / 4
    )


def test_a_running_stream_restates_a_day_after_each_batch(spark, store, tmp_path):
    write_input_file(
        tmp_path,
        "invoice_lines",
        [make_invoice_line(day="2024-06-01"), make_invoice_line(day="2020-01-01")],
    )
    job = totals.track_daily_revenue(
        stream_table(spark, str(tmp_path), "invoice_lines"), store
    )
    running = job.start("100 milliseconds")
    try:
        running.processAllAvailable()
        assert (date(2020, 1, 1), 1, 1) in collect_tuples(
            totals.DAILY_REVENUE.read(store)
        )
        write_input_file(
            tmp_path, "invoice_lines", [make_invoice_line(day="2020-01-01", price="2")]
        )
        running.processAllAvailable()
        assert (date(2020, 1, 1), 3, 2) in collect_tuples(
            totals.DAILY_REVENUE.read(store)
        )
    finally:
        running.stop()


def test_redeliveries_are_dropped_in_the_jvm_with_state_off_the_heap(
    spark, store, tmp_path
):
    write_input_file(tmp_path, "invoice_updates", [update(1, "2025-01-01")] * 3)
    with recorded_plans(spark) as plans:
        invoices.route_updates(
            stream_table(spark, str(tmp_path), "invoice_updates"), store
        ).catch_up()
    assert invoices.ROUTED_LINES.read(store).count() == 1
    assert not any("Arrow" in plan for plan in plans)
    assert any((tmp_path / "store").rglob("*.changelog"))
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_a_backlog_is_worked_off_in_batches_without_piling_up_folders(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_tables, "MOST_FOLDERS", 2)
    for _ in range(5):
        write_input_file(
            tmp_path, "invoice_lines", [make_invoice_line(day="2024-01-07")]
        )
    backlog = stream_table(spark, str(tmp_path), "invoice_lines", files_per_batch=1)
    totals.track_product_windows(backlog, store, weeks=2).catch_up()
    assert store.last_batch == 4
    assert len(store.folders(totals.PRODUCT_WINDOWS.name)) == 2
    expected = [
        (monday, 1, "A", 5, 5) for monday in (date(2023, 12, 25), date(2024, 1, 1))
    ]
    assert sorted(collect_tuples(totals.get_current_top_products(store))) == expected


def test_pairs_catch_up_when_their_codes_turn_frequent_again(spark, store, tmp_path):
    def after(lines):
        write_input_file(tmp_path, "invoice_lines", lines)
        pairs.track_pairs(
            stream_table(spark, str(tmp_path), "invoice_lines"), store, 0.5
        ).catch_up()
        return collect_tuples(store.read(pairs.PRODUCT_PAIRS))

    assert after(make_basket_lines(["AB"])) == [("A", "B", 1, 1.0, 1.0)]
    assert after(make_basket_lines(["A", "A", "C", "D"])) == []
    assert after(make_basket_lines(["B", "B"])) == [("A", "B", 2, 0.5, 2.0)]


def test_an_earlier_line_moves_a_new_customer_with_all_their_sales(
    spark, store, tmp_path
):
    def after(updates):
        write_input_file(tmp_path, "invoice_updates", updates)
        feed = stream_table(spark, str(tmp_path), "invoice_updates")
        countries.track_country_revenue(
            create_valid_sales_df(spark, [make_invoice_line("old", country="Chile")]),
            feed,
            store,
        ).catch_up()
        return sorted(collect_tuples(countries.get_current_country_revenue(store)))

    peru = [
        update(n, "2025-01-05", no, customer=2, country="Peru")
        for n, no in enumerate(["a", "b", None])
    ]
    assert after(peru) == [("Chile", 1, 1), ("Peru", 3, 2)]
    superseded = update(8, "2025-01-01", "a", price="50", customer=2, country="Kenya")
    assert after([superseded, update(9, "2025-01-01", "old", quantity=0)]) == [
        ("Kenya", 3, 2)
    ]


def test_centres_drift_and_customers_are_relabelled(spark, store, tmp_path):
    names = ["Champions", "Loyal Customers", "At Risk", "Lost"]
    habits = [(0, 40), (30, 15), (200, 4), (600, 1)]
    labels = create_input_df(
        spark,
        "segment_labels",
        [(customer, names[customer % 4]) for customer in range(12)],
    )

    def purchases(customer, days_ago, count):
        return [
            make_invoice_line(
                customer=customer, day=date(2024, 12, 31) - timedelta(days_ago)
            )
        ] * count

    def after(lines):
        write_input_file(tmp_path, "invoice_lines", lines)
        segments.track_segments(
            stream_table(spark, str(tmp_path), "invoice_lines"), labels, store
        ).catch_up()
        current = segments.get_current_segments(store).select(
            "customer_id", "segment_label"
        )
        return dict(collect_tuples(current)), sorted(
            collect_tuples(store.read(segments.CENTROIDS))
        )

    first, centres = after(
        [row for n in range(20) for row in purchases(n, *habits[n % 4])]
    )
    assert first == {str(customer): names[customer % 4] for customer in range(20)}

    second, drifted = after(purchases(3, -10, 45))
    assert second == {**first, "3": "Champions"}
    assert Counter(round(new[1] - old[1]) for old, new in zip(centres, drifted)) == {
        10: 3,
        8: 1,
    }
    moved = segments.get_current_segments(store).filter(
        "segment_label != previous_label"
    )
    assert collect_tuples(moved.select("customer_id", "previous_label")) == [
        ("3", "Lost")
    ]
    assert store.read(segments.CUSTOMER_LABELS.name).count() == 21
