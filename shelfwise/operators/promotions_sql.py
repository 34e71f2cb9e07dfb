"""Reference SQL (DuckDB dialect) for the promotion queries, over staged sales."""

from __future__ import annotations

from shelfwise.operators.quality_sql import WITH_SALES

PROMOTION_CTES = """,
base AS (
  SELECT p.product_category, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
         CAST(sum(l.line_item_amount) AS DECIMAL(28,2)) AS total_revenue,
         count(DISTINCT l.product_id) AS product_count
  FROM sl l JOIN products p ON l.product_id = p.product_id
  WHERE l.promotion_id IS NULL GROUP BY p.product_category
),
promo AS (
  SELECT l.promotion_id, pr.promotion_name, p.product_category,
         CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
         CAST(sum(l.line_item_amount) AS DECIMAL(28,2)) AS total_revenue
  FROM sl l JOIN products p ON l.product_id = p.product_id
            JOIN promotion_details pr ON l.promotion_id = pr.promotion_id
  WHERE l.promotion_id IS NOT NULL
  GROUP BY l.promotion_id, pr.promotion_name, p.product_category
),
lift0 AS (
  SELECT pm.promotion_id, pm.promotion_name, pm.product_category AS category,
         CAST(coalesce(b.total_revenue, 0) AS DECIMAL(28,2)) AS baseline_sales,
         pm.total_revenue AS promoted_sales,
         CASE WHEN coalesce(b.total_revenue, 0) = 0 THEN 0.0
              ELSE (CAST(pm.total_revenue AS DOUBLE) - CAST(b.total_revenue AS DOUBLE))
                   / CAST(b.total_revenue AS DOUBLE) * 100.0 END AS sales_lift_percentage
  FROM promo pm LEFT JOIN base b ON pm.product_category = b.product_category
),
lift AS (
  SELECT *, CAST(rank() OVER (ORDER BY sales_lift_percentage DESC) AS INTEGER) AS rank FROM lift0
)"""

WITH_PROMOTIONS = WITH_SALES + PROMOTION_CTES + "\n"

BASELINE_SALES_SQL = WITH_PROMOTIONS + "SELECT * FROM base"
PROMOTED_SALES_SQL = WITH_PROMOTIONS + "SELECT * FROM promo"
PROMOTION_LIFT_SQL = WITH_PROMOTIONS + "SELECT * FROM lift"
TOP_PROMOTIONS_SQL = WITH_PROMOTIONS + """
SELECT * FROM lift
ORDER BY sales_lift_percentage DESC, promotion_id ASC, category ASC NULLS LAST LIMIT 3"""

PROMOTION_VOLUME_LIFT_SQL = WITH_PROMOTIONS + """,
vol AS (
  SELECT pm.promotion_id, pm.product_category AS category,
         CAST(coalesce(b.total_quantity, 0) AS BIGINT) AS baseline_units,
         pm.total_quantity AS promoted_units,
         CASE WHEN coalesce(b.total_quantity, 0) = 0 THEN 0.0
              ELSE (CAST(pm.total_quantity AS DOUBLE) - CAST(b.total_quantity AS DOUBLE))
                   / CAST(b.total_quantity AS DOUBLE) * 100.0 END AS volume_lift_percentage
  FROM promo pm LEFT JOIN base b ON pm.product_category = b.product_category
)
SELECT *, CAST(rank() OVER (ORDER BY volume_lift_percentage DESC) AS INTEGER) AS rank FROM vol"""

BASELINE_PER_PRODUCT_SQL = WITH_PROMOTIONS + """
SELECT product_category, total_revenue, product_count,
       CASE WHEN product_count <> 0 THEN CAST(total_revenue AS DOUBLE) / product_count END
         AS avg_revenue_per_product
FROM base"""
