"""Reference SQL (DuckDB dialect) for the inventory and lost-sales queries."""

from __future__ import annotations

from shelfwise.operators.quality_sql import WITH_SALES

INVENTORY_CTES = """,
tp0 AS (
  SELECT product_id, sum(quantity) AS total_units, sum(line_item_amount) AS total_revenue
  FROM sl GROUP BY product_id ORDER BY total_units DESC, product_id ASC LIMIT 5
),
tp AS (
  SELECT p.product_id, p.product_name, p.product_category,
         CAST(t.total_units AS BIGINT) AS total_units,
         CAST(t.total_revenue AS DECIMAL(28,2)) AS total_revenue, p.current_stock_level
  FROM tp0 t JOIN products p ON t.product_id = p.product_id
),
tps AS (
  SELECT l.product_id, h.store_id, CAST(h.transaction_date AS DATE) AS sale_date, l.quantity
  FROM sl l JOIN sh h ON l.transaction_id = h.transaction_id
  WHERE l.product_id IN (SELECT product_id FROM tp)
),
pss AS (
  SELECT product_id, store_id, count(DISTINCT sale_date) AS days_with_sales,
         CAST(sum(quantity) AS BIGINT) AS total_sold, CAST(avg(quantity) AS DOUBLE) AS avg_daily_sales
  FROM tps GROUP BY product_id, store_id
),
td AS (SELECT CAST(greatest(count(DISTINCT CAST(transaction_date AS DATE)), 1) AS BIGINT)
              AS total_days FROM sh),
ia AS (
  SELECT s.product_id, s.store_id, td.total_days,
    CAST(CASE WHEN tp.current_stock_level = 0 THEN td.total_days - s.days_with_sales ELSE 0 END
         AS BIGINT) AS out_of_stock_days,
    s.avg_daily_sales
  FROM pss s JOIN tp ON s.product_id = tp.product_id CROSS JOIN td
),
inv AS (
  SELECT product_id, store_id, total_days, out_of_stock_days,
    out_of_stock_days * 100.0 / total_days AS out_of_stock_percentage,
    avg_daily_sales * out_of_stock_days AS estimated_lost_sales,
    DATE '2026-01-01' AS analysis_date
  FROM ia
),
snap AS (
  SELECT DISTINCT store_id, product_id, snapshot_date, stock_level FROM inventory_snapshots
  WHERE product_id IN (SELECT product_id FROM tp)
),
du AS (
  SELECT product_id, store_id, sale_date, sum(quantity) AS units FROM tps
  GROUP BY product_id, store_id, sale_date
)"""

WITH_INVENTORY = WITH_SALES + INVENTORY_CTES + "\n"

TOP_PRODUCTS_SQL = WITH_INVENTORY + "SELECT * FROM tp"
PRODUCT_STORE_SALES_SQL = WITH_INVENTORY + "SELECT * FROM pss"
TRADING_DAYS_SQL = WITH_INVENTORY + "SELECT * FROM td"
INVENTORY_ANALYSIS_SQL = WITH_INVENTORY + "SELECT * FROM inv"
INVENTORY_SUMMARY_SQL = WITH_INVENTORY + """
SELECT count(DISTINCT product_id) AS products, count(*) AS product_store_pairs,
       avg(out_of_stock_percentage) AS avg_out_of_stock_percentage,
       coalesce(sum(estimated_lost_sales), 0.0) AS total_estimated_lost_sales
FROM inv"""
LOST_REVENUE_SQL = WITH_INVENTORY + """
SELECT i.product_id, i.store_id, i.estimated_lost_sales, p.unit_price,
       i.estimated_lost_sales * CAST(p.unit_price AS DOUBLE) AS estimated_lost_revenue
FROM inv i LEFT JOIN products p ON i.product_id = p.product_id"""
STOCKOUT_FROM_SNAPSHOTS_SQL = WITH_INVENTORY + """,
pairs AS (
  SELECT product_id, store_id, count(*) AS snapshot_days,
         count(*) FILTER (WHERE stock_level = 0) AS out_of_stock_days,
         count(*) FILTER (WHERE stock_level IS NULL) AS unknown_days,
         min(snapshot_date) AS first_day, max(snapshot_date) AS last_day
  FROM snap GROUP BY product_id, store_id
),
units AS (
  SELECT p.product_id, p.store_id, sum(d.units) AS units
  FROM pairs p JOIN du d ON p.product_id = d.product_id AND p.store_id = d.store_id
  WHERE d.sale_date BETWEEN p.first_day AND p.last_day
  GROUP BY p.product_id, p.store_id
),
calc AS (
  SELECT p.*, CAST(coalesce(u.units, 0) AS BIGINT) AS units_sold,
    CASE WHEN snapshot_days - out_of_stock_days - unknown_days <> 0
         THEN coalesce(u.units, 0) * 1.0 / (snapshot_days - out_of_stock_days - unknown_days) END
      AS avg_daily_sales
  FROM pairs p LEFT JOIN units u ON p.product_id = u.product_id AND p.store_id = u.store_id
)
SELECT product_id, store_id, snapshot_days, out_of_stock_days,
       out_of_stock_days * 100.0 / snapshot_days AS out_of_stock_percentage,
       units_sold, CAST(avg_daily_sales AS DOUBLE) AS avg_daily_sales,
       CAST(avg_daily_sales AS DOUBLE) * out_of_stock_days AS estimated_lost_sales
FROM calc"""
INVENTORY_SALES_CORRELATION_SQL = WITH_INVENTORY + """,
obs AS (
  SELECT s.product_id, CAST(s.stock_level AS DOUBLE) AS x, CAST(coalesce(d.units, 0) AS DOUBLE) AS y
  FROM snap s LEFT JOIN du d ON s.product_id = d.product_id AND s.store_id = d.store_id
                            AND s.snapshot_date = d.sale_date
  WHERE s.stock_level IS NOT NULL
),
st AS (
  SELECT product_id, count(*) AS n, corr(x, y) AS r, min(x) AS x0, max(x) AS x1,
         min(y) AS y0, max(y) AS y1
  FROM obs GROUP BY product_id
)
SELECT tp.product_id, CAST(coalesce(st.n, 0) AS BIGINT) AS observations,
  CASE WHEN st.n >= 2 AND st.x0 <> st.x1 AND st.y0 <> st.y1 THEN st.r END AS correlation
FROM tp LEFT JOIN st ON tp.product_id = st.product_id"""
