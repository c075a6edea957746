"""DuckDB SQL for reading, cleaning and auditing the raw input."""

from tillhouse.queries.common_sql import (
    AMOUNT,
    IS_SALE,
    SALES_CTE,
    SALES_FROM_LINES_CTE,
)
from tillhouse.sources.sales_csv import HEADER_COLUMNS, MISSING_TOKENS

_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_COLUMN_EXPRESSIONS = ",\n           ".join(
    f"if(list_contains({list(MISSING_TOKENS)}, fields[list_position(names, '{header}')]), NULL,"
    f" fields[list_position(names, '{header}')]) AS {column}"
    for header, column in HEADER_COLUMNS.items()
)

# ISO-8859-1 maps each byte to the code point with the same value.
_RECORDS_CTE = rf"""
texts AS (
    SELECT file_name, array_to_string(list_transform(bytes, lambda b: chr(('0x' || b)::INT)), '') AS text
    FROM (SELECT file_name, regexp_extract_all(hex(content), '..') AS bytes FROM export_files)
),
file_lines AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM (SELECT file_name,
                 list_filter(regexp_split_to_array(text, '\r?\n'), lambda l: trim(l, ' ') <> '') AS lines
          FROM texts)
),
split_lines AS (
    SELECT file_name, record_no,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM file_lines
),
headers AS (
    SELECT file_name, list_transform(fields, lambda name: regexp_replace(name, '^\s+|\s+$', '', 'g')) AS names
    FROM split_lines WHERE record_no = 0
),
records AS (
    SELECT file_name, record_no,
           {_COLUMN_EXPRESSIONS}
    FROM split_lines JOIN headers USING (file_name)
    WHERE record_no > 0 AND list_has_all(names, {list(HEADER_COLUMNS)})
)"""

_VALIDATED_CTE = rf"""{_RECORDS_CTE},
parsed AS (
    SELECT *,
           if(regexp_full_match(quantity, {_NUMBER_PATTERN}), try_cast(quantity AS DOUBLE), NULL) AS units,
           if(regexp_full_match(unit_price, {_NUMBER_PATTERN}),
              round(try_cast(unit_price AS DECIMAL(38, 12)), 4), NULL) AS price,
           if(regexp_full_match(customer_id, {_NUMBER_PATTERN}),
              try_cast(trunc(try_cast(customer_id AS DECIMAL(38, 12))) AS BIGINT), NULL) AS buyer,
           CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d\d\d\d \d\d?:\d\d(:\d\d)?')
                THEN try_strptime(invoice_date, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
                WHEN regexp_full_match(invoice_date, '\d\d\d\d-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?')
                THEN try_strptime(replace(invoice_date, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
           END AS sold_at
    FROM records
),
checked AS (
    SELECT *,
           CASE WHEN (units BETWEEN 1 AND 2147483647 AND units = floor(units)) IS NOT TRUE THEN 'quantity'
                WHEN (price > 0 AND price < 100000000000000) IS NOT TRUE THEN 'unit_price'
                WHEN buyer IS NULL THEN 'customer_id'
                WHEN description IS NULL THEN 'description'
                WHEN sold_at IS NULL THEN 'invoice_date' END AS failed_column
    FROM parsed
),
source_lines AS (
    SELECT file_name, record_no, invoice_no, stock_code, description, try_cast(units AS INT) AS quantity,
           sold_at AS invoice_date, try_cast(price AS DECIMAL(18, 4)) AS unit_price, buyer AS customer_id,
           country, row_number() OVER (ORDER BY file_name, record_no) AS src_order
    FROM checked WHERE failed_column IS NULL
)"""

CSV_SALES = f"{_VALIDATED_CTE}, {SALES_FROM_LINES_CTE}"

READ_SALES_CSV = f"WITH {_RECORDS_CTE} SELECT * FROM records"

CLEAN_CSV_LINES = f"""
WITH {_VALIDATED_CTE}
SELECT * EXCLUDE (src_order) REPLACE (customer_id::VARCHAR AS customer_id),
       ({AMOUNT})::DECIMAL(29, 4) AS line_revenue
FROM source_lines
"""

QUARANTINE_CSV_LINES = f"""
WITH {_VALIDATED_CTE},
failed AS (
    SELECT *, CASE failed_column WHEN 'quantity' THEN quantity WHEN 'unit_price' THEN unit_price
                   WHEN 'customer_id' THEN customer_id WHEN 'invoice_date' THEN invoice_date END AS raw_value
    FROM checked WHERE failed_column IS NOT NULL
)
SELECT file_name, record_no, failed_column,
       CASE WHEN raw_value IS NULL THEN 'missing'
            WHEN failed_column = 'quantity' AND units <= 0 THEN 'not_positive'
            WHEN failed_column = 'unit_price' AND price <= 0 THEN 'not_positive'
            ELSE 'unreadable' END AS reason,
       raw_value
FROM failed
"""

AUDIT_EXPORT_FILES = f"""
WITH {_VALIDATED_CTE},
files AS (
    SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original,
           list_filter({list(HEADER_COLUMNS)},
                       lambda name: list_contains(names, name) IS NOT TRUE) AS missing_columns
    FROM export_files LEFT JOIN headers USING (file_name)
)
SELECT file_name, len(missing_columns) = 0 AS accepted, missing_columns,
       (SELECT count(*) FROM file_lines l WHERE l.file_name = f.file_name AND record_no > 0) AS records,
       (SELECT count(*) FROM source_lines l WHERE l.file_name = f.file_name) AS clean_records,
       nullif(original, file_name) AS duplicate_of
FROM files f
"""

LOAD_WAREHOUSE = f"""
WITH {CSV_SALES}
SELECT count(*) AS total_rows_loaded, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT stock_code) AS unique_products, count(DISTINCT full_date) AS unique_dates,
       round(coalesce(sum(line_revenue), 0), 2)::DOUBLE AS total_revenue,
       min(full_date)::VARCHAR || ' → ' || max(full_date)::VARCHAR AS date_range
FROM sales
"""

VALID_SALES = f"""
SELECT * REPLACE (customer_id::VARCHAR AS customer_id), ({AMOUNT})::DECIMAL(29, 4) AS line_revenue
FROM invoice_lines WHERE {IS_SALE}
"""

CLEANING_LOSS_BY_MONTH = f"""
SELECT strftime(invoice_date, '%Y-%m') AS period,
       CASE WHEN quantity < 0 THEN 'return'
            WHEN coalesce(quantity, 0) = 0 THEN 'no_quantity'
            WHEN coalesce(unit_price, 0) <= 0 THEN 'no_price'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN description IS NULL THEN 'no_description'
            WHEN invoice_date IS NULL THEN 'no_date'
            ELSE 'sale' END AS outcome,
       count(*) AS line_count, coalesce(sum({AMOUNT}), 0)::DOUBLE AS amount
FROM invoice_lines GROUP BY ALL
"""

DUPLICATE_SALE_LINES = f"""
WITH {SALES_CTE}
SELECT min(src_order) AS first_src_order, invoice_no, stock_code, customer_id::VARCHAR AS customer_id,
       count(*) AS copies, (sum(line_revenue) - min(line_revenue))::DOUBLE AS extra_revenue
FROM sales
GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
HAVING count(*) > 1
"""

MATCHED_RETURNS = f"""
WITH {SALES_CTE},
matches AS (
    SELECT r.src_order, r.invoice_date, -r.quantity::BIGINT AS returned_units, s.src_order AS sale_src_order,
           (r.invoice_date::DATE - s.full_date)::INT AS days_to_return, s.quantity AS sold, s.unit_price
    FROM (FROM invoice_lines WHERE quantity < 0) r LEFT JOIN sales s
      ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.invoice_date <= r.invoice_date
    QUALIFY row_number() OVER (PARTITION BY r.src_order ORDER BY s.invoice_date DESC, s.src_order DESC) = 1
),
credits AS (
    SELECT *, sold + returned_units - sum(returned_units) OVER in_turn AS rest
    FROM matches WINDOW in_turn AS (PARTITION BY sale_src_order ORDER BY invoice_date, src_order)
)
SELECT src_order, returned_units, sale_src_order, days_to_return,
       least(returned_units, greatest(coalesce(rest, 0), 0))::BIGINT AS credited_units,
       coalesce(credited_units * unit_price::DECIMAL(28, 4), 0)::DOUBLE AS credited_revenue
FROM credits
"""
