"""Reference SQL (DuckDB dialect) for loyalty, notifications and segmentation."""

from __future__ import annotations

from shelfwise.operators.notifications import BODY_TEMPLATE, FALLBACK_NAME, SUBJECT
from shelfwise.operators.quality_sql import WITH_SALES


def _sql_text(text: str) -> str:
    """A Python string as a DuckDB string expression (newlines via chr(10))."""
    pieces = ["'" + part.replace("'", "''") + "'" for part in text.split("\n")]
    return " || chr(10) || ".join(pieces)


def _body_sql() -> str:
    name = f"CASE WHEN first_name IS NULL OR first_name = '' THEN '{FALLBACK_NAME}' ELSE first_name END"
    head, rest = BODY_TEMPLATE.split("{name}")
    mid, tail = rest.split("{points_earned}")
    mid2, tail2 = tail.split("{total_points}")
    return (f"{_sql_text(head)} || {name} || {_sql_text(mid)} || CAST(points_earned AS VARCHAR) || "
            f"{_sql_text(mid2)} || CAST(total_points AS VARCHAR) || {_sql_text(tail2)}")


LOYALTY_CTES = """,
rules_ok AS (
  SELECT * FROM loyalty_rules
  WHERE points_per_unit_spend IS NOT NULL AND min_spend_threshold IS NOT NULL
),
mc AS (
  SELECT h.*, r.rule_id, r.rule_name, r.points_per_unit_spend, r.bonus_points,
    row_number() OVER (PARTITION BY h.transaction_id
                       ORDER BY r.min_spend_threshold DESC NULLS LAST, r.rule_id) AS rn
  FROM sh h LEFT JOIN rules_ok r ON r.min_spend_threshold <= h.total_amount
),
mt AS (SELECT * FROM mc WHERE rn = 1),
ledger AS (
  SELECT transaction_id, customer_id, total_amount AS transaction_amount,
    CAST(floor(total_amount * points_per_unit_spend) AS BIGINT) + coalesce(bonus_points, 0)
      AS points_earned,
    rule_name AS rule_applied, transaction_date
  FROM mt WHERE rule_id IS NOT NULL
),
lc AS (
  SELECT customer_id, sum(points_earned) AS earned,
         max(CAST(transaction_date AS DATE)) AS last_sale
  FROM ledger GROUP BY customer_id
),
bal AS (
  SELECT c.customer_id,
    CAST(CASE WHEN lc.customer_id IS NOT NULL THEN coalesce(c.total_loyalty_points, 0) + lc.earned
         ELSE c.total_loyalty_points END AS BIGINT) AS total_loyalty_points,
    CASE WHEN lc.customer_id IS NOT NULL THEN greatest(c.last_purchase_date, lc.last_sale)
         ELSE c.last_purchase_date END AS last_purchase_date
  FROM customer_details c LEFT JOIN lc ON c.customer_id = lc.customer_id
),
pc AS (
  SELECT customer_id, max(CAST(transaction_date AS DATE)) AS last_sale, count(*) AS freq,
         sum(total_amount) AS spend
  FROM sh GROUP BY customer_id
),
latest_day AS (SELECT max(CAST(transaction_date AS DATE)) AS as_of FROM sh),
rfm AS (
  SELECT c.customer_id, coalesce(pc.last_sale, b.last_purchase_date) AS last_purchase,
    CAST(CASE WHEN coalesce(pc.last_sale, b.last_purchase_date) IS NULL THEN 999
         ELSE date_diff('day', coalesce(pc.last_sale, b.last_purchase_date), latest_day.as_of) END
         AS INTEGER) AS recency_days,
    CAST(coalesce(pc.freq, 0) AS BIGINT) AS frequency,
    CAST(coalesce(pc.spend, 0) AS DECIMAL(28,2)) AS monetary_value,
    CAST(coalesce(b.total_loyalty_points, 0) AS BIGINT) AS loyalty_points
  FROM customer_details c LEFT JOIN pc ON c.customer_id = pc.customer_id
       LEFT JOIN bal b ON c.customer_id = b.customer_id CROSS JOIN latest_day
),
ranked AS (
  SELECT monetary_value, row_number() OVER (ORDER BY monetary_value DESC) - 1 AS pos FROM rfm
),
thr AS (
  SELECT n.customers, CAST(coalesce((SELECT monetary_value FROM ranked
                                     WHERE pos = floor(n.customers * 0.1)), 0) AS DECIMAL(28,2))
           AS spend_threshold
  FROM (SELECT count(*) AS customers FROM rfm) n
),
seg AS (
  SELECT r.customer_id,
    CASE WHEN r.monetary_value >= t.spend_threshold THEN 'High-Spenders'
         WHEN r.recency_days >= 60 AND r.loyalty_points > 0 THEN 'At-Risk'
         ELSE 'Regular' END AS segment_name,
    r.recency_days, r.frequency, r.monetary_value, r.loyalty_points,
    DATE '2026-01-01' AS segment_date
  FROM rfm r CROSS JOIN thr t
),
cand AS (
  SELECT DISTINCT l.customer_id, c.email, c.first_name, l.points_earned,
         b.total_loyalty_points AS total_points
  FROM ledger l JOIN customer_details c ON l.customer_id = c.customer_id
       JOIN bal b ON l.customer_id = b.customer_id
)"""

WITH_LOYALTY = WITH_SALES + LOYALTY_CTES + "\n"

MATCH_LOYALTY_TIER_SQL = WITH_LOYALTY + """
SELECT transaction_id, customer_id, total_amount, rule_id, rule_name FROM mt"""
LOYALTY_LEDGER_SQL = WITH_LOYALTY + "SELECT * FROM ledger"
CUSTOMER_BALANCES_SQL = WITH_LOYALTY + "SELECT * FROM bal"
PROCESSED_TRANSACTIONS_SQL = WITH_LOYALTY + """
SELECT h.transaction_id, h.customer_id, l.points_earned, true AS processed
FROM sh h LEFT JOIN ledger l ON h.transaction_id = l.transaction_id"""
LOYALTY_SUMMARY_SQL = WITH_LOYALTY + """
SELECT (SELECT count(*) FROM ledger) AS ledger_rows,
       CAST((SELECT coalesce(sum(points_earned), 0) FROM ledger) AS BIGINT) AS points_awarded,
       (SELECT count(*) FROM bal WHERE total_loyalty_points > 0) AS customers_with_points"""
NOTIFICATION_CANDIDATES_SQL = WITH_LOYALTY + "SELECT * FROM cand"
NOTIFICATION_OUTBOX_SQL = WITH_LOYALTY + f"""
SELECT sha256(concat_ws('|', '2026-01-01', customer_id, CAST(points_earned AS VARCHAR))) AS notification_id,
  customer_id, email, '{SUBJECT}' AS subject, {_body_sql()} AS body,
  points_earned, total_points, 'pending' AS status,
  TIMESTAMPTZ '2026-01-01 02:00:00+00' AS created_timestamp
FROM cand"""
RFM_METRICS_SQL = WITH_LOYALTY + "SELECT * FROM rfm"
SPEND_THRESHOLD_SQL = WITH_LOYALTY + "SELECT * FROM thr"
CUSTOMER_SEGMENTS_SQL = WITH_LOYALTY + "SELECT * FROM seg"
UPDATED_CUSTOMER_MASTER_SQL = WITH_LOYALTY + """
SELECT c.customer_id, c.first_name, c.email, c.loyalty_status, b.total_loyalty_points,
       b.last_purchase_date, s.segment_name AS segment_id
FROM customer_details c LEFT JOIN bal b ON c.customer_id = b.customer_id
     LEFT JOIN seg s ON c.customer_id = s.customer_id"""
SEGMENT_DISTRIBUTION_SQL = WITH_LOYALTY + """
SELECT segment_name, count(*) AS customer_count,
       count(*) * 100.0 / (SELECT count(*) FROM seg) AS percentage
FROM seg GROUP BY segment_name"""
SEGMENTS_INTERPOLATED_SQL = WITH_LOYALTY + """,
p AS (SELECT quantile_cont(CAST(monetary_value AS DOUBLE), 0.9) AS p90 FROM rfm)
SELECT r.customer_id, r.monetary_value, p.p90,
  CASE WHEN CAST(r.monetary_value AS DOUBLE) > p.p90 THEN 'HS'
       WHEN b.last_purchase_date < DATE '2025-11-02' AND r.loyalty_points > 0 THEN 'AR' END
    AS segment
FROM rfm r LEFT JOIN bal b ON r.customer_id = b.customer_id CROSS JOIN p"""
