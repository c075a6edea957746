import gzip
import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from tests.awkward_data import generate_edge_case_rows
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    measure_max_task_shuffle_rows,
    create_input_df,
    recorded_plans,
    collect_tuples,
    measure_row_metrics,
    write_tables,
)
from tillhouse.cluster import files
from tillhouse.operators import cleaning
from tillhouse.queries import baskets, ingest
from tillhouse.sources import rule_json, sales_csv
from tillhouse.sources.archive import restore_files, log_file_warnings
from tillhouse.sources.sales_csv import HEADER_COLUMNS, CsvFormat
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.streaming import csv_files


def parse_csv_records(spark, *lines):
    content = "\n".join([CSV_HEADER, *lines]).encode("latin-1")
    return sales_csv.from_archive(
        create_input_df(spark, "export_files", [("f.csv", content)])
    ).records()


def test_parsing_unquotes_values_and_preserves_content(spark):
    records_df = parse_csv_records(
        spark, '"1", A ,"CAFÉ 7"", \\",NA,"null","",  ', "  ", "2,,,,,,,UK,surplus"
    )
    assert sorted(collect_tuples(records_df)) == [
        ("f.csv", 1, "1", " A ", 'CAFÉ 7", \\', None, None, None, "  ", None),
        ("f.csv", 2, "2", None, None, None, None, None, None, "UK"),
    ]


def test_record_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [
        f"{number},A,MUG,1,2024-01-01,1,1,UK" + "\r\n" * (1 + number % 3)
        for number in range(1, 301)
    ]
    (tmp_path / "big.csv").write_bytes(
        ("\n" * 1500 + CSV_HEADER + "\r\n" + "".join(lines)).encode()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    # This limit makes a whole-file read fail.
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    records_df = sales_csv.from_folder(session, str(tmp_path / "big.csv")).records()
    assert session.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    assert_same_rows(
        records_df.select("record_no", "invoice_no"),
        [(n, str(n)) for n in range(1, 301)],
    )


def test_whole_file_and_split_reads_match(spark):
    archive_df = create_input_df(
        spark, "export_files", generate_edge_case_rows()["export_files"]
    )
    archive_source = sales_csv.from_archive(archive_df)
    folder_source = sales_csv.from_folder(spark, restore_files(archive_df))
    assert_same_rows(folder_source.records(), collect_tuples(archive_source.records()))
    assert_same_rows(folder_source.files(), collect_tuples(archive_source.files()))


@pytest.mark.parametrize("encoding, accepted", [("ISO-8859-1", 5), ("UTF-8", 8)])
def test_archive_folder_and_streaming_reads_match(
    spark, store, tmp_path, encoding, accepted
):
    bom = b"\xef\xbb\xbf"
    record = b"1,A,MUG,1,2024-01-01,1,1,UK"
    body = b"\r\n".join([CSV_HEADER.encode(), record, b" ", bom + record, record])
    archive = [
        (name, body)
        for name in (
            "plain.csv",
            "plain.txt",
            "語" * 80 + ".csv",
            "_march.csv",
            ".april",
        )
    ]
    archive += [
        ("marked.csv", bom + body),
        ("marked.txt", bom + body + b"\n"),
        ("late", bom + b"\n" + body),
    ]
    archive += [
        ("twice", 2 * bom + body),
        ("mark only", bom),
        ("_empty.csv", b""),
        ("blank.csv", b"\n \n"),
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, content in [*archive, ("_SUCCESS", b"")]:
        (landing_dir / name).write_bytes(content)

    csv_format = CsvFormat(encoding)
    archive_df = create_input_df(spark, "export_files", archive)
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    expected = sales_csv.from_archive(archive_df, csv_format)
    assert expected.records().count() == 3 * accepted
    for session, folder in [
        (spark, str(landing_dir)),
        (split_session, str(landing_dir)),
        (spark, restore_files(archive_df)),
    ]:
        actual = sales_csv.from_folder(session, folder, csv_format)
        assert_same_rows(actual.records(), collect_tuples(expected.records()))
        assert_same_rows(actual.files(), collect_tuples(expected.files()))

    for _ in range(2):
        csv_files.ingest_new_files(str(landing_dir), store, csv_format).catch_up()
    sales_df = cleaning.clean_records(expected.records()).drop("src_order")
    assert_same_rows(csv_files.CLEAN_LINES.read(store), collect_tuples(sales_df))
    nonempty_rejected_df = expected.rejected_files().filter(
        "file_name NOT IN ('mark only', '_empty.csv')"
    )
    assert_same_rows(
        csv_files.REJECTED_FILES.read(store), collect_tuples(nonempty_rejected_df)
    )


def test_records_and_rejected_files_come_from_single_read(spark, tmp_path):
    (tmp_path / "good.csv").write_text(f"{CSV_HEADER}\n1,A")
    (tmp_path / "bad.csv").write_text("no header")
    source = sales_csv.from_folder(spark, str(tmp_path))
    for path in tmp_path.iterdir():
        path.write_text("")
    assert (source.records().count(), source.rejected_files().count()) == (1, 1)


@pytest.mark.parametrize(
    "query, table, stored",
    [
        (ingest.read_sales_csv, "export_files", sales_csv.REJECTED_FILES),
        (baskets.read_stored_rules, "rule_files", rule_json.UNREADABLE_FILES),
    ],
)
def test_all_invalid_file_names_are_stored_and_logged(
    spark, tmp_path, caplog, query, table, stored
):
    names = [f"bad {number}.csv" for number in range(60)]
    data_dir = write_tables(tmp_path, **{table: [(name, "made up") for name in names]})
    assert query(spark, data_dir, output_dir=str(tmp_path / "out")).isEmpty()
    assert {
        row.file_name
        for row in TableStore(spark, str(tmp_path / "out")).read(stored).collect()
    } == set(names)
    assert all(name in caplog.text for name in names)


def test_gzip_file_is_decompressed(spark, tmp_path):
    (tmp_path / "f.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\n1,A,É".encode("latin-1"))
    )
    records_df = sales_csv.from_folder(spark, str(tmp_path)).records()
    assert collect_tuples(records_df.select("file_name", "description")) == [
        ("f.csv.gz", "É")
    ]


def test_encoding_and_header_names_are_configurable(spark, tmp_path):
    headers = {f"{name} №": column for name, column in HEADER_COLUMNS.items()}
    (tmp_path / "f.csv").write_text(
        ",".join(headers) + "\n1,A,😀,1,2024-01-01,1,1,Ελλάδα", "utf-8-sig"
    )
    records_df = sales_csv.from_folder(
        spark, str(tmp_path), CsvFormat("UTF-8", headers)
    ).records()
    assert collect_tuples(records_df.select("description", "country")) == [
        ("😀", "Ελλάδα")
    ]


def test_files_with_missing_columns_are_reported(spark, tmp_path, caplog):
    (tmp_path / "empty.csv").touch()
    (tmp_path / "lower.csv").write_text(
        CSV_HEADER.replace("Country", "country") + "\n1,A,B,1,2024-01-01,1,1,UK"
    )
    (tmp_path / "fine.csv").write_text(CSV_HEADER)
    source = sales_csv.from_folder(spark, str(tmp_path))
    log_file_warnings(source.rejected_files(), sales_csv.MISSING_COLUMN_MESSAGE)
    assert_same_rows(
        source.rejected_files(),
        [("empty.csv", CSV_HEADER.split(",")), ("lower.csv", ["Country"])],
    )
    assert (
        "2 file(s) skipped for lack of a required column: empty.csv, lower.csv"
        in caplog.text
    )
    assert source.records().isEmpty()


def test_restore_files_preserves_bytes_and_prevents_path_traversal(spark):
    archive = [
        *generate_edge_case_rows()["export_files"],
        ("../escape.csv", b"\x00\xff"),
        ("plain.gz", b"as is"),
    ]
    folder = Path(
        urlparse(restore_files(create_input_df(spark, "export_files", archive))).path
    )
    restored = [
        path.read_bytes() for path in folder.iterdir() if path.name[0] not in "._"
    ]
    assert sorted(restored) == sorted(content for _, content in archive)


def test_cleaning_accepts_numeric_boundary_values(spark):
    records_df = parse_csv_records(
        spark,
        "1,A,B,2147483647,3/7/2024 9:05,99999999999999.99994,9223372036854775807.9,UK",
        ",,B, +1.20e1 ,2024-03-07,.00005,-0042.7,",
    )
    sales_df = cleaning.clean_records(records_df).orderBy("record_no")
    max_price = Decimal("99999999999999.9999")
    assert collect_tuples(
        sales_df.select(
            "quantity", "invoice_date", "unit_price", "customer_id", "line_revenue"
        )
    ) == [
        (
            2**31 - 1,
            datetime(2024, 3, 7, 9, 5),
            max_price,
            2**63 - 1,
            max_price * (2**31 - 1),
        ),
        (12, datetime(2024, 3, 7), Decimal("0.0001"), -42, Decimal("0.0012")),
    ]


def test_invalid_records_are_rejected_with_first_validation_error(spark):
    # The invalid records are synthetic.
    errors_by_line = {
        "1,A,,-1,soon,x,x,UK": ("quantity", "not_positive", "-1"),
        "1,A,B,-1e99,2024-01-01,1,1,UK": ("quantity", "not_positive", "-1e99"),
        "1,A,B,1.5,2024-01-01,1,1,UK": ("quantity", "unreadable", "1.5"),
        "1,A,B,1e-99,2024-01-01,1,1,UK": ("quantity", "unreadable", "1e-99"),
        "1,A,B,2147483648,2024-01-01,1,1,UK": ("quantity", "unreadable", "2147483648"),
        "1,A,B": ("quantity", "missing", None),
        "1,A,B,1,2024-01-01,0.00004,1,UK": ("unit_price", "not_positive", "0.00004"),
        "1,A,B,1,2024-01-01,1e14,1,UK": ("unit_price", "unreadable", "1e14"),
        "1,A,B,1,2024-01-01,"
        + "9" * 60
        + ",1,UK": ("unit_price", "unreadable", "9" * 60),
        "1,A,B,1,2024-01-01,NaN,1,UK": ("unit_price", "missing", None),
        "1,A,,1,soon,1,1e19,UK": ("customer_id", "unreadable", "1e19"),
        "1,A,NA,1,soon,1,1,UK": ("description", "missing", None),
        "1,A,B,1,2/30/2024 9:00,1,1,UK": (
            "invoice_date",
            "unreadable",
            "2/30/2024 9:00",
        ),
    }
    records_df = parse_csv_records(spark, *errors_by_line)
    rejected_df = cleaning.get_rejected_records(records_df).orderBy("record_no")
    assert collect_tuples(
        rejected_df.select("failed_column", "reason", "raw_value")
    ) == list(errors_by_line.values())
    assert_same_rows(
        rejected_df.select(*records_df.columns), collect_tuples(records_df)
    )
    assert cleaning.clean_records(records_df).isEmpty()


def test_rules_round_trip_through_json(spark, tmp_path):
    rules = [
        (2, ['TIN 7"  \\ '], ["CAFÉ", "😀"], 0.02, 1.0, 3.5),
        (1, [""], ["A"], 0.5, 0.25, 9.0),
    ]
    schema = "rank int, " + ", ".join(map(" ".join, rule_json.RULE_FIELDS.items()))
    path = tmp_path / "rules.json"
    rule_json.write_rules(create_local_dataframe(spark, rules, schema), str(path))
    assert [rule["lift"] for rule in json.loads(path.read_text())] == [9.0, 3.5]
    assert_same_rows(
        rule_json.parse_rules(rule_json.read_files(spark, str(path))).drop("file_name"),
        rules,
    )

    rule_json.write_rules(create_local_dataframe(spark, [], schema), str(path))
    assert json.loads(path.read_text()) == []


def test_interrupted_write_preserves_published_rules(spark, tmp_path, monkeypatch):
    def fail_mid_write(session, path, text):
        original_write(session, path, text[:1])
        raise InterruptedError

    path = tmp_path / "rules.json"
    original_write = files._draft
    path.write_text('[{"lift": 2}]')
    monkeypatch.setattr(files, "_draft", fail_mid_write)
    schema = "rank int, " + ", ".join(map(" ".join, rule_json.RULE_FIELDS.items()))
    with pytest.raises(InterruptedError):
        rule_json.write_rules(create_local_dataframe(spark, [], schema), str(path))
    assert json.loads(path.read_text()) == [{"lift": 2}]


def test_malformed_rule_files_are_skipped_and_logged(spark, tmp_path, caplog):
    # The malformed files are synthetic.
    malformed = [
        '[{"lift": 1}, {"lift"',
        '[{"lift": 1}',
        '{"lift": 1}',
        "[{'lift': 1}]",
        "[] []",
        "null",
        "",
    ]
    malformed += [
        '[{"lift": 1}],"x":1',
        '[{"lift": 1}],"complete":true}',
        '[{"lift": 1}]]',
    ]
    for number, content in enumerate(malformed):
        (tmp_path / f"{number}.json").write_text(content)
    (tmp_path / "fine.json").write_text("\n[]\n")
    files_df = rule_json.read_files(spark, str(tmp_path))
    log_file_warnings(
        rule_json.find_unreadable_files(files_df), rule_json.INVALID_ARRAY_MESSAGE
    )
    assert rule_json.parse_rules(files_df).isEmpty()
    names = ", ".join(f"{number}.json" for number in range(len(malformed)))
    assert f"10 file(s) skipped as no complete JSON array: {names}" in caplog.messages


def test_missing_rule_file_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="Path does not exist"):
        rule_json.read_files(spark, str(tmp_path / "absent.json"))


def test_header_detection_avoids_sort_aggregate(spark, tmp_path):
    # Synthetic files: one has entire splits of blank lines before its header; the other has only blank lines.
    blank_lines = b"  \n" * 100
    archive = [
        ("a.csv", blank_lines + f"{CSV_HEADER}\n1,A\n\n2,B\n".encode()),
        ("b.csv", blank_lines),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 100)
    with recorded_plans(session) as plans:
        records_df = ingest.read_sales_csv(
            session, write_tables(tmp_path, export_files=archive)
        )
        numbered_df = records_df.select("file_name", "record_no", "stock_code")
        assert_same_rows(numbered_df, [("a.csv", 1, "A"), ("a.csv", 2, "B")])
    assert not any("SortAggregate" in plan for plan in plans)


@pytest.mark.parametrize("multiline", [False, True])
def test_shuffle_rows_per_task_are_bounded_without_broadcast_joins(
    cramped_spark, tmp_path, multiline
):
    # Synthetic skewed input: many small files, plus one containing half of all lines.
    line_counts = {"long.csv": 60_000} | {f"{number}.csv": 1500 for number in range(40)}
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text(
            "\n".join(["A", *(f"{name} {n}" for n in range(1, line_count + 1))])
        )
    expected = [
        (name, n, f"{name} {n}")
        for name, line_count in line_counts.items()
        for n in range(1, line_count + 1)
    ]
    cramped_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Use one partition per file so that write-only tasks are smaller than join tasks.
    cramped_spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    csv_format = CsvFormat(header_columns={"A": "a"}, multiline=multiline)

    def check_records():
        assert_same_rows(
            sales_csv.from_folder(cramped_spark, str(tmp_path), csv_format).records(),
            expected,
        )

    assert measure_max_task_shuffle_rows(cramped_spark, check_records) < 15_000


def test_header_lookup_for_many_files_avoids_shuffling_lines(spark, tmp_path):
    # Synthetic files with two different column orders, plus one with only blank lines.
    names = [f"{number}.csv" for number in range(200)]
    line_count = 100
    for name, header in zip(names, ["A,B", "B,A"] * 100):
        (tmp_path / name).write_text(
            f" \n{header}\n" + f"{header.lower()}\n" * line_count
        )
    (tmp_path / "blank.csv").write_text(" \n\n")
    session = spark.newSession()
    # This threshold is large enough to broadcast one number per file, but not the file paths.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 500)
    csv_format = CsvFormat(header_columns={"A": "a"})
    sources = []
    row_metrics = measure_row_metrics(
        session,
        lambda: sources.append(
            sales_csv.from_folder(session, str(tmp_path), csv_format)
        ),
    )
    # The lines are shuffled only once, when they are repartitioned for storage.
    assert row_metrics.shuffled < 1.1 * len(names) * line_count
    assert_same_rows(
        sources[0].records(),
        [(name, n + 1, "a") for name in names for n in range(line_count)],
    )
    assert collect_tuples(sources[0].rejected_files()) == [("blank.csv", ["A"])]
