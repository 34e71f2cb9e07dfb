"""Reference SQL (DuckDB dialect) for typing, normalisation, the quality rules and routing.

These statements restate the ingestion jobs as plain SQL over the delivered
tables registered as views under their own names.  The test suite runs them
in DuckDB and compares their results with the Spark jobs.  ``sales_ctes``
builds the shared common table expressions; the constants below are the
individual queries.
"""

from __future__ import annotations

AMOUNT_RE = r"-?[0-9]+(\.[0-9]{1,2})?"


def parse_amount_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '{AMOUNT_RE}') "
            f"THEN TRY_CAST(trim({expr}) AS DECIMAL(18,2)) END")


def utc_date_sql(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


def sales_ctes(p: str = "", header_src: str = "store_sales_header",
               line_src: str = "store_sales_line_items") -> str:
    """CTEs {p}th, {p}tl, {p}nl (typed and split), {p}vh, {p}vl (tagged) and the routed tables
    {p}sh, {p}sl, {p}hl, {p}qh, {p}ql."""
    return f"""
{p}th AS (
  SELECT transaction_id, customer_id, store_id, transaction_date, total_amount, load_timestamp,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN try_strptime(transaction_date, '%Y-%m-%d')
         WHEN regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS transaction_ts,
    {parse_amount_sql('total_amount')} AS total
  FROM {header_src}
),
{p}tl AS (
  SELECT line_item_id, transaction_id, product_id, promotion_id, quantity, line_item_amount,
    load_timestamp, {parse_amount_sql('line_item_amount')} AS amount
  FROM {line_src}
),
{p}sx AS (
  SELECT *, len(parts) AS n, unnest(range(len(parts))) AS i
  FROM (SELECT *, string_split(product_id, ',') AS parts FROM {p}tl WHERE contains(product_id, ','))
),
{p}nl AS (
  SELECT line_item_id, transaction_id, product_id, promotion_id, quantity, amount,
         line_item_amount, load_timestamp
  FROM {p}tl WHERE product_id IS NULL OR NOT contains(product_id, ',')
  UNION ALL
  SELECT line_item_id * 1000 + i, transaction_id, trim(parts[i + 1]), NULL,
    CAST(floor(quantity / n) AS BIGINT)
      + CASE WHEN i < quantity - n * floor(quantity / n) THEN 1 ELSE 0 END,
    CAST((floor(CAST(amount * 100 AS BIGINT) / n)
      + CASE WHEN i < CAST(amount * 100 AS BIGINT) - n * floor(CAST(amount * 100 AS BIGINT) / n)
             THEN 1 ELSE 0 END) / 100 AS DECIMAL(18,2)),
    line_item_amount, load_timestamp
  FROM {p}sx
),
{p}hk AS (SELECT transaction_id, count(*) AS key_rows FROM {p}th
          WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
{p}ls AS (SELECT transaction_id, sum(amount) AS line_sum FROM {p}nl
          WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
{p}hf AS (
  SELECT h.*, CAST(coalesce(s.line_sum, 0) AS DECIMAL(28,2)) AS line_sum,
    (h.customer_id IS NULL OR h.customer_id IN ('', 'INVALID')) AS b1,
    (h.store_id IS NULL OR h.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)) AS b2,
    (h.customer_id IS NULL OR h.customer_id NOT IN
       (SELECT customer_id FROM customer_details WHERE customer_id IS NOT NULL)) AS b3,
    (h.transaction_ts IS NULL) AS b4,
    (h.total IS NULL OR h.total <= 0) AS b5,
    (h.total IS NOT NULL AND abs(h.total - coalesce(s.line_sum, 0)) > 0.01) AS b10,
    (h.transaction_id IS NULL OR k.key_rows > 1) AS bkey
  FROM {p}th h LEFT JOIN {p}hk k ON h.transaction_id = k.transaction_id
              LEFT JOIN {p}ls s ON h.transaction_id = s.transaction_id
),
{p}vh AS (
  SELECT *, CASE WHEN b1 THEN 'REJECTED: Missing or NULL customer_id'
                 WHEN b2 THEN 'REJECTED: Invalid store_id'
                 WHEN b3 THEN 'REJECTED: Invalid customer_id'
                 WHEN b4 THEN 'REJECTED: Invalid transaction_date'
                 WHEN b5 THEN 'REJECTED: Invalid total_amount'
                 WHEN b10 THEN 'REJECTED: Total amount mismatch'
                 WHEN bkey THEN 'REJECTED: Key constraint violation' END AS rejection_reason
  FROM {p}hf
),
{p}lk AS (SELECT line_item_id, count(*) AS key_rows FROM {p}nl
          WHERE line_item_id IS NOT NULL GROUP BY line_item_id),
{p}hs AS (SELECT transaction_id, bool_or(rejection_reason IS NULL) AS header_staged FROM {p}vh
          WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
{p}lf AS (
  SELECT l.*, s.header_staged,
    (l.product_id IS NULL OR l.product_id = '') AS b6,
    (l.product_id IS NULL OR l.product_id NOT IN
       (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS b7,
    (l.amount IS NULL OR l.amount <= 0) AS b8,
    (s.transaction_id IS NULL) AS b9,
    (l.line_item_id IS NULL OR k.key_rows > 1 OR l.quantity IS NULL) AS bkey
  FROM {p}nl l LEFT JOIN {p}lk k ON l.line_item_id = k.line_item_id
              LEFT JOIN {p}hs s ON l.transaction_id = s.transaction_id
),
{p}vl AS (
  SELECT *, CASE WHEN b6 THEN 'REJECTED: Missing product_id'
                 WHEN b7 THEN 'REJECTED: Invalid product_id'
                 WHEN b8 THEN 'REJECTED: Invalid line_item_amount'
                 WHEN b9 THEN 'REJECTED: Invalid transaction_id'
                 WHEN bkey THEN 'REJECTED: Key constraint violation' END AS rejection_reason
  FROM {p}lf
),
{p}sh AS (
  SELECT transaction_id, customer_id, store_id, transaction_ts AS transaction_date,
         total AS total_amount
  FROM {p}vh WHERE rejection_reason IS NULL
),
{p}sl AS (
  SELECT line_item_id, transaction_id, product_id, promotion_id, quantity, amount AS line_item_amount
  FROM {p}vl WHERE rejection_reason IS NULL AND header_staged
),
{p}hl AS (
  SELECT line_item_id, transaction_id, product_id, promotion_id, quantity, amount AS line_item_amount
  FROM {p}vl WHERE rejection_reason IS NULL AND NOT coalesce(header_staged, false)
),
{p}qh AS (
  SELECT transaction_id, customer_id, store_id, transaction_date, total_amount, rejection_reason,
         TIMESTAMPTZ '2026-01-01 02:00:00+00' AS rejection_timestamp
  FROM {p}vh WHERE rejection_reason IS NOT NULL
),
{p}ql AS (
  SELECT line_item_id, transaction_id, product_id, promotion_id, quantity, line_item_amount,
         rejection_reason, TIMESTAMPTZ '2026-01-01 02:00:00+00' AS rejection_timestamp
  FROM {p}vl WHERE rejection_reason IS NOT NULL
)"""


SALES_CTES = sales_ctes()
WITH_SALES = "WITH " + SALES_CTES + "\n"

HEADER_TEXT = "transaction_id, customer_id, store_id, transaction_date, total_amount"
LINE_TEXT = "line_item_id, transaction_id, product_id, promotion_id, quantity, line_item_amount"

TYPED_SALES_HEADERS_SQL = WITH_SALES + """
SELECT transaction_id, customer_id, store_id, transaction_ts, total, load_timestamp FROM th"""

TYPED_SALES_LINES_SQL = WITH_SALES + """
SELECT line_item_id, transaction_id, product_id, promotion_id, quantity, amount, load_timestamp FROM tl"""

SPLIT_PRODUCTS_ALLOCATE_SQL = WITH_SALES + """
SELECT line_item_id, transaction_id, product_id, promotion_id, quantity, amount, load_timestamp FROM nl"""

SPLIT_PRODUCTS_REPLICATE_SQL = WITH_SALES + """,
rn AS (
  SELECT *, len(parts) AS n, unnest(range(len(parts))) AS i
  FROM (SELECT *, string_split(product_id, ',') AS parts FROM tl WHERE contains(product_id, ','))
),
rk AS (
  SELECT *, trim(trim(parts[i + 1]), '"') AS tok,
    row_number() OVER (ORDER BY line_item_id NULLS LAST, transaction_id NULLS LAST,
      product_id NULLS LAST, promotion_id NULLS LAST, quantity NULLS LAST, amount NULLS LAST,
      load_timestamp NULLS LAST, i) - 1 AS k
  FROM rn
),
mx AS (SELECT max(line_item_id) AS m FROM tl)
SELECT line_item_id, transaction_id, product_id, promotion_id, quantity, amount, load_timestamp
FROM tl WHERE product_id IS NULL OR NOT contains(product_id, ',')
UNION ALL
SELECT mx.m + 1 + k, transaction_id, tok, promotion_id, quantity,
       CAST(sign(CAST(amount * 100 AS BIGINT))
            * floor((abs(CAST(amount * 100 AS BIGINT)) * 2 + n) / (2 * n)) / 100 AS DECIMAL(18,2)),
       load_timestamp
FROM rk CROSS JOIN mx WHERE tok <> ''"""

DROP_PARTIAL_DEPENDENCIES_SQL = """
SELECT line_item_id, transaction_id, product_id, promotion_id, quantity, line_item_amount,
       load_timestamp
FROM store_sales_line_items"""

DROP_TRANSITIVE_DEPENDENCIES_SQL = """
SELECT transaction_id, customer_id, store_id, transaction_date, total_amount, load_timestamp
FROM store_sales_header"""

NORMALIZATION_AUDIT_SQL = WITH_SALES + """
SELECT 'store_sales_line_items' AS table_name,
  (SELECT count(*) FROM tl) AS rows_before, (SELECT count(*) FROM nl) AS rows_after,
  (SELECT count(*) FROM tl WHERE contains(product_id, ',')) AS multi_valued_before,
  (SELECT count(*) FROM nl WHERE contains(product_id, ',')) AS multi_valued_after,
  'product_category,product_name' AS removed_columns
UNION ALL
SELECT 'store_sales_header', (SELECT count(*) FROM th), (SELECT count(*) FROM th), 0, 0,
  'store_city,store_region'"""

DQ_MISSING_CUSTOMER_SQL = WITH_SALES + f"SELECT {HEADER_TEXT} FROM hf WHERE b1"
DQ_UNKNOWN_STORE_SQL = WITH_SALES + f"SELECT {HEADER_TEXT} FROM hf WHERE b2"
DQ_UNKNOWN_CUSTOMER_SQL = WITH_SALES + f"SELECT {HEADER_TEXT} FROM hf WHERE b3"
DQ_INVALID_DATE_SQL = WITH_SALES + f"SELECT {HEADER_TEXT} FROM hf WHERE b4"
DQ_INVALID_TOTAL_SQL = WITH_SALES + f"SELECT {HEADER_TEXT} FROM hf WHERE b5"
DQ_TOTAL_MISMATCH_SQL = WITH_SALES + f"SELECT {HEADER_TEXT} FROM hf WHERE b10"
DQ_MISSING_PRODUCT_SQL = WITH_SALES + f"SELECT {LINE_TEXT} FROM lf WHERE b6"
DQ_UNKNOWN_PRODUCT_SQL = WITH_SALES + f"SELECT {LINE_TEXT} FROM lf WHERE b7"
DQ_INVALID_LINE_AMOUNT_SQL = WITH_SALES + f"SELECT {LINE_TEXT} FROM lf WHERE b8"
DQ_ORPHAN_LINE_SQL = WITH_SALES + f"SELECT {LINE_TEXT} FROM lf WHERE b9"

VALIDATE_HEADERS_SQL = WITH_SALES + f"""
SELECT {HEADER_TEXT}, transaction_ts, total, rejection_reason FROM vh"""

VALIDATE_LINES_SQL = WITH_SALES + """
SELECT line_item_id, transaction_id, product_id, promotion_id, quantity, amount, rejection_reason
FROM vl"""

KEY_CONSTRAINT_VIOLATIONS_SQL = WITH_SALES + """,
hv AS (SELECT h.transaction_id, h.total, h.transaction_ts, k.key_rows FROM th h
       LEFT JOIN hk k ON h.transaction_id = k.transaction_id),
lv AS (SELECT l.line_item_id, l.quantity, k.key_rows FROM nl l
       LEFT JOIN lk k ON l.line_item_id = k.line_item_id)
SELECT 'header' AS record_type, transaction_id AS record_key, 'NULL key' AS violation
  FROM hv WHERE transaction_id IS NULL
UNION ALL SELECT 'header', transaction_id, 'duplicate key' FROM hv WHERE key_rows > 1
UNION ALL SELECT 'header', transaction_id, 'NULL total' FROM hv WHERE total IS NULL
UNION ALL SELECT 'header', transaction_id, 'NULL date' FROM hv WHERE transaction_ts IS NULL
UNION ALL SELECT 'line', CAST(line_item_id AS VARCHAR), 'NULL key' FROM lv WHERE line_item_id IS NULL
UNION ALL SELECT 'line', CAST(line_item_id AS VARCHAR), 'duplicate key' FROM lv WHERE key_rows > 1
UNION ALL SELECT 'line', CAST(line_item_id AS VARCHAR), 'NULL quantity' FROM lv WHERE quantity IS NULL"""

MISMATCH_DETAIL_SQL = WITH_SALES + """
SELECT transaction_id, total, line_sum,
  'Total mismatch: header=' || CAST(total AS VARCHAR) || ', lines=' || CAST(line_sum AS VARCHAR)
    AS reason
FROM hf WHERE b10"""

STAGED_SALES_HEADERS_SQL = WITH_SALES + "SELECT * FROM sh"
STAGED_SALES_LINES_SQL = WITH_SALES + "SELECT * FROM sl"
HELD_SALES_LINES_SQL = WITH_SALES + "SELECT * FROM hl"
QUARANTINED_SALES_HEADERS_SQL = WITH_SALES + "SELECT * FROM qh"
QUARANTINED_SALES_LINES_SQL = WITH_SALES + "SELECT * FROM ql"

INGEST_COUNTS_CTE = """
counts AS (
  SELECT 'Header Records' AS record_type, (SELECT count(*) FROM vh) AS input_rows,
    (SELECT count(*) FROM sh) AS staged, (SELECT count(*) FROM qh) AS quarantined, 0 AS held
  UNION ALL
  SELECT 'Line Item Records', (SELECT count(*) FROM vl), (SELECT count(*) FROM sl),
    (SELECT count(*) FROM ql), (SELECT count(*) FROM hl)
)"""

INGEST_SALES_SQL = WITH_SALES + "," + INGEST_COUNTS_CTE + """
SELECT record_type, input_rows, staged, quarantined, held FROM counts"""
