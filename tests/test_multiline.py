"""Tests for CSV files with newlines in quoted fields, using Python's CSV reader as the reference."""

import csv
import io
import random

import pytest

from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    collect_tuples,
    measure_row_metrics,
)
from tillhouse.plans import warehouse
from tillhouse.sources import sales_csv
from tillhouse.sources.archive import read_as_archive
from tillhouse.sources.sales_csv import HEADER_COLUMNS, CsvFormat

# Synthetic text fragments, combined at random to generate field values.
CSV_FRAGMENTS = [
    "a",
    "é",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    " ",
    "\\",
    '",',
    ',"',
    "x\n" * 90,
]


def generate_multiline_csv(seed, line_terminator):
    rng, buffer = random.Random(seed), io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(["A", "B", "C"])
    for _ in range(60):
        writer.writerow(
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(4))) for _ in range(3)
        )
        buffer.write(
            rng.choice(["", line_terminator, f'7" TIN,stray "quote,c{line_terminator}'])
        )
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("encoding", "block_bytes"), [("UTF-8", 150), ("ISO-8859-1", 2**20)]
)
def test_parsed_records_are_independent_of_block_boundaries(
    spark, tmp_path, encoding, block_bytes
):
    file_contents = {
        "unix.csv": generate_multiline_csv(1, "\n"),
        "_windows.csv": generate_multiline_csv(2, "\r\n")[:-2],
        "empty.csv": "",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode(encoding))
    expected = [
        (name, record_no, *record)
        for name, text in file_contents.items()
        for record_no, record in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
        if record_no
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    csv_format = CsvFormat(
        encoding, {"A": "a", "B": "b", "C": "c"}, ["NULL"], multiline=True
    )
    folder_source = sales_csv.from_folder(session, str(tmp_path), csv_format)
    archive_source = sales_csv.from_archive(
        read_as_archive(spark, str(tmp_path)), csv_format
    )
    for source in (folder_source, archive_source):
        assert_same_rows(source.records(), expected)
        assert collect_tuples(source.rejected_files()) == [
            ("empty.csv", ["A", "B", "C"])
        ]


def test_unclosed_quote_corrupts_only_remainder_of_same_file(store, tmp_path):
    # Synthetic files: a.csv ends inside a quoted field, and c.csv has no row number column.
    sale = '1,P,"MUG,\nRED",2,2024-01-01,1.5,7,UK'
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f'Row,{CSV_HEADER}\n20,{sale}\n21,1,P,"MUG,2,2024-01-01,1.5,7,UK\n22\n'
    )
    (input_dir / "b.csv").write_text(f"Row,{CSV_HEADER}\n10,{sale}\n")
    (input_dir / "c.csv").write_text(f"{CSV_HEADER}\n{sale}\n")
    csv_format = CsvFormat("UTF-8", HEADER_COLUMNS | {"Row": "row_no"}, multiline=True)
    sales_df = warehouse.load_sales_lines(store, str(input_dir), csv_format)
    expected = [(20, "a.csv", "MUG,\nRED"), (10, "b.csv", "MUG,\nRED")]
    assert_same_rows(sales_df.select("row_no", "file_name", "description"), expected)
    assert collect_tuples(store.read(sales_csv.REJECTED_FILES)) == [("c.csv", ["Row"])]


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    values = [
        "MUG,\n\nRED" if record_no % 100 == 0 else "MUG, RED"
        for record_no in range(1, 5001)
    ]
    records = "".join(
        f'{record_no},"{value}"\n' for record_no, value in enumerate(values, 1)
    )
    (tmp_path / "a.csv").write_text(f"A,B\n{records}")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    csv_format = CsvFormat("UTF-8", {"A": "a", "B": "b"}, multiline=True)

    def check_records():
        expected = [
            ("a.csv", record_no, str(record_no), value)
            for record_no, value in enumerate(values, 1)
        ]
        assert_same_rows(
            sales_csv.from_folder(session, str(tmp_path), csv_format).records(),
            expected,
        )

    assert measure_row_metrics(session, check_records).shuffled < 500
