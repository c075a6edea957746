"""Tests for the execution cost of streaming CSV ingestion."""

from datetime import date

from tests.support import CSV_HEADER, recorded_plans, collect_tuples, write_tables
from tillhouse.queries import streams


def test_file_batch_load_avoids_sort_aggregate(spark, tmp_path):
    # Synthetic CSV export.
    content = f"{CSV_HEADER}\n" + "1,A,MUG,2,2024-01-01,1.5,7,UK\n" * 3
    data_dir = write_tables(tmp_path, export_files=[("a.csv", content.encode())])
    with recorded_plans(spark) as plans:
        actual = collect_tuples(streams.stream_load_export_files(spark, data_dir))
    assert actual == [("a.csv", 3, 9.0, date(2024, 1, 1), date(2024, 1, 1))]
    assert not any("SortAggregate" in plan for plan in plans)
