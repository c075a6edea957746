"""Generate a small synthetic dataset with nulls, ties, duplicates, skewed keys and unusual strings."""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from tests.support import CSV_HEADER, make_invoice_line, write_tables

# The last two descriptions sort differently in code point order and UTF-16 order.
PRODUCT_DESCRIPTIONS = [
    "MUG",
    "MUG ",
    "mug",
    "",
    'TIN 7", RED',
    "BACK\\SLASH",
    "CAFÉ",
    "LONG " * 400,
    "～",
    "😀",
]
STOCK_CODES = ["A", "a", "A ", "007", "7", "", None, *(f"P{n}" for n in range(30))]
COUNTRIES = ["United Kingdom"] * 6 + [
    "united kingdom",
    "",
    None,
    None,
    "Türkiye",
    "Korea, Republic of",
]
CUSTOMER_IDS = [42] * 12 + [9, 100, 0, -5, 2**63 - 1, None, *range(200, 218)]
PRICES = ["1", "1", "2.5", "0.0001", "0.005", "19.99"] * 4 + ["0", "-1", None]
QUANTITIES = [1, 1, 2, 12] * 6 + [0, -3, None, 50_000]
# The first timestamp falls in Havana's DST gap (00:00 to 01:00 on March 10).
INVOICE_TIMESTAMPS = [
    datetime(2024, 3, 10, 0, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    None,
] + [
    datetime(2023, 10, 2, 9) + timedelta(days=day)
    for day in range(0, 240, 3)
    if day % 7 != 5
]


def _generate_invoice_lines(rng, invoice_no):
    customer_id = rng.choice(CUSTOMER_IDS)
    invoice_date = rng.choice(INVOICE_TIMESTAMPS)
    country = rng.choice(COUNTRIES)
    group_start = 3 * rng.randrange(len(STOCK_CODES) // 3)
    codes = [
        code
        for code in STOCK_CODES[group_start : group_start + 3]
        if rng.random() < 0.8
    ] + [rng.choice(STOCK_CODES)]
    lines = []
    for code in codes:
        index = STOCK_CODES.index(code)
        default_description = (
            PRODUCT_DESCRIPTIONS[index]
            if index < len(PRODUCT_DESCRIPTIONS)
            else f"ITEM {min(index, 33)}"
        )
        description = (
            default_description
            if rng.random() < 0.9
            else rng.choice([*PRODUCT_DESCRIPTIONS, None])
        )
        quantity = rng.choice(QUANTITIES)
        price = rng.choice(PRICES)
        lines.append(
            make_invoice_line(
                invoice_no,
                code,
                quantity,
                price,
                customer_id,
                invoice_date,
                description=description,
                country=country,
            )
        )
    return lines + lines[: rng.random() < 0.1]


def _generate_updates(rng):
    rows = []
    for _ in range(90):
        invoice_no = rng.choice(
            [None, "", *map(str, range(0, 400, 10)), *(f"N{n}" for n in range(15))]
        )
        new_customer_id = rng.choice([None, None, 900, 901, 902])
        overrides = rng.choice([{}] * 5 + [{"quantity": 0}, {"stock_code": "NEW"}])
        received_at = datetime(2024, 6, 1) + timedelta(hours=rng.randrange(0, 200, 12))
        lag = rng.choice(
            [
                None,
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(-2),
            ]
        )
        for row in _generate_invoice_lines(rng, invoice_no):
            row = {**row, **overrides, "received_at": received_at}
            row.update({"customer_id": new_customer_id} if new_customer_id else {})
            row.update({"invoice_date": received_at - lag} if lag else {})
            rows.append(row)
    rng.shuffle(rows)
    rows = [{"line_id": line_id, **row} for line_id, row in enumerate(rows)]
    return rows + rng.choices(rows, k=40)


def _generate_csv_file(rng, headers, line_terminator, quoting=csv.QUOTE_MINIMAL):
    dirty_values = [
        "NA",
        "null",
        "",
        "six",
        " 3 ",
        "1.5",
        "1e2",
        "-0",
        "0.00004",
        "99999999999",
        "2/30/2024 9:00",
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow(headers)
    for _ in range(70):
        for row in _generate_invoice_lines(rng, f"X{rng.randrange(400)}"):
            date_format = rng.choice(
                ["%-m/%-d/%Y %-H:%M", "%m/%d/%Y %H:%M:%S", "%Y-%m-%d", "%Y-%m-%dT%X"]
            )
            row["invoice_date"] = rng.choice(INVOICE_TIMESTAMPS[3:]).strftime(
                date_format
            )
            values = dict(zip(CSV_HEADER.split(","), row.values()))
            fields = [values.get(name.strip()) for name in headers]
            if rng.random() < 0.15:
                fields[rng.randrange(len(fields))] = rng.choice(dirty_values)
            writer.writerow(
                rng.choice([fields] * 20 + [fields[:3], [*fields, "surplus"]])
            )
        buffer.write(rng.choice([""] * 10 + [line_terminator, f"  {line_terminator}"]))
    return buffer.getvalue().encode("latin-1", "replace")


def _generate_export_files(rng):
    headers = CSV_HEADER.split(",")
    base_csv = _generate_csv_file(rng, headers, "\n")
    return [
        ("b.csv", base_csv),
        ("a copy+1%.csv", base_csv),
        (
            "_hidden/é:1.csv",
            b"\n \n"
            + _generate_csv_file(
                rng, [f" {name}\t" for name in reversed(headers)], "\r\n"
            ),
        ),
        (
            "quoted.csv",
            _generate_csv_file(
                rng, ["Till", *headers, "Country"], "\r\n", csv.QUOTE_ALL
            ).rstrip(),
        ),
        ("incomplete.csv", _generate_csv_file(rng, headers[:-1], "\n")),
        ("header only.csv", CSV_HEADER.encode()),
        ("empty.csv", b""),
        ("empty too.csv", b""),
    ]


def _generate_rule_files(rng):
    def generate_rules():
        descriptions = [*PRODUCT_DESCRIPTIONS, "ITEM 12", "ITEM 13", "NEVER SOLD", None]
        return [
            {
                "antecedents": rng.choices(
                    descriptions, k=rng.choice([0, 1, 1, 1, 2, 3])
                ),
                "consequents": rng.choice(
                    [None, *[rng.choices(descriptions, k=k) for k in (1, 1, 2)]]
                ),
                "confidence": rng.choice([None, 0.5, 0.5, 0.75, 1]),
                "remark": {"nested": [1]},
            }
            for _ in range(25)
        ]

    valid_json = json.dumps(generate_rules(), indent=2)
    return [
        ("one.json", valid_json),
        ("again.json", valid_json),
        ("compact.json", json.dumps([*generate_rules(), {}], ensure_ascii=False)),
        ("cut off.json", valid_json[:-2]),
        ("followed.json", valid_json + " []"),
        ("object.json", json.dumps(generate_rules()[0])),
        ("none.json", "[]"),
        ("empty.json", ""),
    ]


def generate_edge_case_rows(seed=7):
    """Return the generated rows, keyed by table name."""
    rng = random.Random(seed)
    invoice_numbers = [None, None, "", *map(str, range(400))]
    lines = [
        row
        for _ in range(420)
        for row in _generate_invoice_lines(rng, rng.choice(invoice_numbers))
    ]
    lines += [
        make_invoice_line(
            "SPIKE", "P1", 2**31 - 1, "0.01", customer_id, INVOICE_TIMESTAMPS[9]
        )
        for customer_id in (100, 9)
    ]
    src_orders = rng.sample(range(-50, 10 * len(lines)), len(lines))
    labels = ["Champions", "Loyal Customers", "At Risk", "Lost", "lost", ""]
    lookup_inputs = [
        "42",
        " 42\t",
        " 42 \r\n",
        "042",
        "42.0",
        "-5",
        "0",
        "4 2",
        "",
        None,
        "9",
        "201",
        "7",
    ]
    return {
        "invoice_lines": [
            {"src_order": src_order, **row} for src_order, row in zip(src_orders, lines)
        ],
        "invoice_updates": _generate_updates(rng),
        "export_files": _generate_export_files(rng),
        "rule_files": _generate_rule_files(rng),
        "segment_labels": [
            (n, labels[n % 6]) for n in (42, 100, -5, 777, *range(204, 216))
        ],
        "customer_lookups": [
            (n, datetime(2025, 1, 1), text) for n, text in enumerate(lookup_inputs * 2)
        ],
    }


def write_edge_case_tables(data_dir, seed=7):
    return write_tables(data_dir, **generate_edge_case_rows(seed))
