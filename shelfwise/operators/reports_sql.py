"""Reference SQL (DuckDB dialect) for the quality reports and the night-by-night views."""

from __future__ import annotations

from shelfwise.operators.quality_sql import INGEST_COUNTS_CTE, WITH_SALES, sales_ctes

WITH_COUNTS = WITH_SALES + "," + INGEST_COUNTS_CTE + "\n"


def _rate(part: str, whole: str) -> str:
    return (f"CASE WHEN {whole} = 0 THEN 0.0 ELSE "
            f"CAST(round(CAST({part} AS DECIMAL(38,6)) * 100 / CAST({whole} AS DECIMAL(38,6)), 2)"
            f" AS DOUBLE) END")


VALIDATION_SUMMARY_SQL = WITH_COUNTS + f"""
SELECT record_type, input_rows AS total_records, staged AS valid_records,
       quarantined AS rejected_records, {_rate('staged', 'input_rows')} AS validation_rate
FROM counts"""

REJECTION_REASONS_HEADERS_SQL = WITH_SALES + """
SELECT rejection_reason, count(*) AS count FROM qh GROUP BY rejection_reason"""

REJECTION_REASONS_LINES_SQL = WITH_SALES + """
SELECT rejection_reason, count(*) AS count FROM ql GROUP BY rejection_reason"""

REJECTION_EXAMPLES_SQL = WITH_SALES + """,
qk AS (
  SELECT 'header' AS record_type, rejection_reason, transaction_id AS key_text,
         CAST(NULL AS BIGINT) AS key_num FROM qh
  UNION ALL
  SELECT 'line', rejection_reason, CAST(line_item_id AS VARCHAR), line_item_id FROM ql
),
cnt AS (SELECT record_type, rejection_reason, count(*) AS cnt FROM qk
        GROUP BY record_type, rejection_reason),
firsts AS (
  SELECT record_type, rejection_reason, key_text, key_num FROM
    (SELECT DISTINCT record_type, rejection_reason, key_text, key_num FROM qk
     WHERE key_text IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY record_type, rejection_reason
                             ORDER BY key_num, key_text) <= 3
),
ex AS (
  SELECT record_type, rejection_reason,
         string_agg(key_text, ', ' ORDER BY key_num, key_text) AS examples
  FROM firsts GROUP BY record_type, rejection_reason
)
SELECT c.record_type, c.rejection_reason,
  CASE c.rejection_reason
    WHEN 'REJECTED: Missing or NULL customer_id' THEN '1'
    WHEN 'REJECTED: Invalid store_id' THEN '2'
    WHEN 'REJECTED: Invalid customer_id' THEN '3'
    WHEN 'REJECTED: Invalid transaction_date' THEN '4'
    WHEN 'REJECTED: Invalid total_amount' THEN '5'
    WHEN 'REJECTED: Total amount mismatch' THEN '10'
    WHEN 'REJECTED: Missing product_id' THEN '6'
    WHEN 'REJECTED: Invalid product_id' THEN '7'
    WHEN 'REJECTED: Invalid line_item_amount' THEN '8'
    WHEN 'REJECTED: Invalid transaction_id' THEN '9'
    ELSE 'Unknown' END AS rule,
  c.cnt AS count, coalesce(e.examples, '') AS examples
FROM cnt c LEFT JOIN ex e ON c.record_type = e.record_type
                         AND c.rejection_reason = e.rejection_reason"""

OVERALL_QUALITY_SQL = WITH_COUNTS + f"""
SELECT {_rate('s', 't')} AS validation_rate, {_rate('q', 't')} AS rejection_rate
FROM (SELECT sum(input_rows) AS t, sum(staged) AS s, sum(quarantined) AS q FROM counts)"""

SAMPLE_RECORDS_SQL = WITH_SALES + """
SELECT * FROM (SELECT 'rejected_header' AS sample_type, transaction_id AS record_key,
                      rejection_reason AS reason
               FROM qh ORDER BY transaction_id NULLS LAST, rejection_reason LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'rejected_line', CAST(line_item_id AS VARCHAR), rejection_reason
               FROM ql ORDER BY line_item_id NULLS LAST, rejection_reason LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'valid_header', transaction_id, CAST(NULL AS VARCHAR)
               FROM sh ORDER BY transaction_id LIMIT 1)"""

LAYER_ROW_COUNTS_SQL = WITH_SALES + """
SELECT 'raw' AS layer, 'store_sales_header' AS table_name, (SELECT count(*) FROM th) AS rows
UNION ALL SELECT 'raw', 'store_sales_line_items', (SELECT count(*) FROM tl)
UNION ALL SELECT 'staging', 'staged_sales_headers', (SELECT count(*) FROM sh)
UNION ALL SELECT 'staging', 'staged_sales_lines', (SELECT count(*) FROM sl)
UNION ALL SELECT 'quarantine', 'quarantined_sales_headers', (SELECT count(*) FROM qh)
UNION ALL SELECT 'quarantine', 'quarantined_sales_lines', (SELECT count(*) FROM ql)
UNION ALL SELECT 'held', 'held_sales_lines', (SELECT count(*) FROM hl)
UNION ALL SELECT 'master', 'stores', (SELECT count(*) FROM stores)
UNION ALL SELECT 'master', 'products', (SELECT count(*) FROM products)
UNION ALL SELECT 'master', 'customer_details', (SELECT count(*) FROM customer_details)
UNION ALL SELECT 'master', 'promotion_details', (SELECT count(*) FROM promotion_details)
UNION ALL SELECT 'master', 'loyalty_rules', (SELECT count(*) FROM loyalty_rules)"""

UNPROCESSED_TRANSACTIONS_SQL = "WITH " + """
cutoff AS (
  SELECT max(d) AS d FROM (
    SELECT CAST(timezone('UTC', load_timestamp) AS DATE) AS d FROM store_sales_header
    UNION ALL
    SELECT CAST(timezone('UTC', load_timestamp) AS DATE) FROM store_sales_line_items)
),
early_h AS (SELECT * FROM store_sales_header
            WHERE CAST(timezone('UTC', load_timestamp) AS DATE) < (SELECT d FROM cutoff)),
early_l AS (SELECT * FROM store_sales_line_items
            WHERE CAST(timezone('UTC', load_timestamp) AS DATE) < (SELECT d FROM cutoff)),
""" + sales_ctes() + "," + sales_ctes("e_", "early_h", "early_l") + """
SELECT * FROM sh WHERE transaction_id NOT IN (SELECT transaction_id FROM e_sh)"""

# Night-by-night replay, written the direct way: every night judges every header
# row loaded by then against the lines loaded by then.
QUARANTINE_HISTORY_SQL = WITH_SALES + """,
nights AS (SELECT DISTINCT CAST(timezone('UTC', load_timestamp) AS DATE) AS d
           FROM store_sales_header),
hn AS (SELECT n.d, h.* FROM nights n
       JOIN hf h ON CAST(timezone('UTC', h.load_timestamp) AS DATE) <= n.d
       WHERE h.transaction_id IS NOT NULL),
lnn AS (SELECT n.d, l.transaction_id, sum(l.amount) AS s FROM nights n
        JOIN nl l ON CAST(timezone('UTC', l.load_timestamp) AS DATE) <= n.d
        WHERE l.transaction_id IS NOT NULL GROUP BY n.d, l.transaction_id),
hkn AS (SELECT d, transaction_id, count(*) AS c FROM hn GROUP BY d, transaction_id),
jv AS (
  SELECT hn.d, hn.transaction_id,
    CASE WHEN b1 THEN 'REJECTED: Missing or NULL customer_id'
         WHEN b2 THEN 'REJECTED: Invalid store_id'
         WHEN b3 THEN 'REJECTED: Invalid customer_id'
         WHEN b4 THEN 'REJECTED: Invalid transaction_date'
         WHEN b5 THEN 'REJECTED: Invalid total_amount'
         WHEN abs(hn.total - coalesce(lnn.s, 0)) > 0.01 THEN 'REJECTED: Total amount mismatch'
         WHEN hkn.c > 1 THEN 'REJECTED: Key constraint violation' END AS reason
  FROM hn LEFT JOIN lnn ON hn.d = lnn.d AND hn.transaction_id = lnn.transaction_id
          LEFT JOIN hkn ON hn.d = hkn.d AND hn.transaction_id = hkn.transaction_id
),
firsts AS (SELECT transaction_id, min(d) AS first_night FROM jv WHERE reason IS NOT NULL
           GROUP BY transaction_id)
SELECT f.transaction_id, min(j.reason) AS rejection_reason, f.first_night
FROM firsts f JOIN jv j ON j.transaction_id = f.transaction_id AND j.d = f.first_night
WHERE j.reason IS NOT NULL
GROUP BY f.transaction_id, f.first_night"""
