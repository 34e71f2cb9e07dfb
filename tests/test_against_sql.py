"""Every batch job equals its reference SQL (run in DuckDB) on the small and the odd data sets."""

import pytest

from shelfwise import jobs
from shelfwise.operators import inventory_sql, loyalty_sql, promotions_sql, quality_sql, reports_sql
from tests.compare import assert_same, data_dir

CASES = {
    "typed_sales_headers": quality_sql.TYPED_SALES_HEADERS_SQL,
    "typed_sales_lines": quality_sql.TYPED_SALES_LINES_SQL,
    "split_products_allocate": quality_sql.SPLIT_PRODUCTS_ALLOCATE_SQL,
    "split_products_replicate": quality_sql.SPLIT_PRODUCTS_REPLICATE_SQL,
    "drop_partial_dependencies": quality_sql.DROP_PARTIAL_DEPENDENCIES_SQL,
    "drop_transitive_dependencies": quality_sql.DROP_TRANSITIVE_DEPENDENCIES_SQL,
    "normalization_audit": quality_sql.NORMALIZATION_AUDIT_SQL,
    "dq_missing_customer": quality_sql.DQ_MISSING_CUSTOMER_SQL,
    "dq_unknown_store": quality_sql.DQ_UNKNOWN_STORE_SQL,
    "dq_unknown_customer": quality_sql.DQ_UNKNOWN_CUSTOMER_SQL,
    "dq_invalid_date": quality_sql.DQ_INVALID_DATE_SQL,
    "dq_invalid_total": quality_sql.DQ_INVALID_TOTAL_SQL,
    "dq_total_mismatch": quality_sql.DQ_TOTAL_MISMATCH_SQL,
    "dq_missing_product": quality_sql.DQ_MISSING_PRODUCT_SQL,
    "dq_unknown_product": quality_sql.DQ_UNKNOWN_PRODUCT_SQL,
    "dq_invalid_line_amount": quality_sql.DQ_INVALID_LINE_AMOUNT_SQL,
    "dq_orphan_line": quality_sql.DQ_ORPHAN_LINE_SQL,
    "validate_headers": quality_sql.VALIDATE_HEADERS_SQL,
    "validate_lines": quality_sql.VALIDATE_LINES_SQL,
    "key_constraint_violations": quality_sql.KEY_CONSTRAINT_VIOLATIONS_SQL,
    "mismatch_detail": quality_sql.MISMATCH_DETAIL_SQL,
    "staged_sales_headers": quality_sql.STAGED_SALES_HEADERS_SQL,
    "staged_sales_lines": quality_sql.STAGED_SALES_LINES_SQL,
    "held_sales_lines": quality_sql.HELD_SALES_LINES_SQL,
    "quarantined_sales_headers": quality_sql.QUARANTINED_SALES_HEADERS_SQL,
    "quarantined_sales_lines": quality_sql.QUARANTINED_SALES_LINES_SQL,
    "ingest_sales": quality_sql.INGEST_SALES_SQL,
    "baseline_sales": promotions_sql.BASELINE_SALES_SQL,
    "promoted_sales": promotions_sql.PROMOTED_SALES_SQL,
    "promotion_lift": promotions_sql.PROMOTION_LIFT_SQL,
    "top_promotions": promotions_sql.TOP_PROMOTIONS_SQL,
    "promotion_volume_lift": promotions_sql.PROMOTION_VOLUME_LIFT_SQL,
    "baseline_per_product": promotions_sql.BASELINE_PER_PRODUCT_SQL,
    "match_loyalty_tier": loyalty_sql.MATCH_LOYALTY_TIER_SQL,
    "loyalty_ledger": loyalty_sql.LOYALTY_LEDGER_SQL,
    "customer_balances": loyalty_sql.CUSTOMER_BALANCES_SQL,
    "processed_transactions": loyalty_sql.PROCESSED_TRANSACTIONS_SQL,
    "loyalty_summary": loyalty_sql.LOYALTY_SUMMARY_SQL,
    "notification_candidates": loyalty_sql.NOTIFICATION_CANDIDATES_SQL,
    "notification_outbox": loyalty_sql.NOTIFICATION_OUTBOX_SQL,
    "rfm_metrics": loyalty_sql.RFM_METRICS_SQL,
    "spend_threshold": loyalty_sql.SPEND_THRESHOLD_SQL,
    "customer_segments": loyalty_sql.CUSTOMER_SEGMENTS_SQL,
    "updated_customer_master": loyalty_sql.UPDATED_CUSTOMER_MASTER_SQL,
    "segment_distribution": loyalty_sql.SEGMENT_DISTRIBUTION_SQL,
    "segments_interpolated": loyalty_sql.SEGMENTS_INTERPOLATED_SQL,
    "top_products": inventory_sql.TOP_PRODUCTS_SQL,
    "product_store_sales": inventory_sql.PRODUCT_STORE_SALES_SQL,
    "trading_days": inventory_sql.TRADING_DAYS_SQL,
    "inventory_analysis": inventory_sql.INVENTORY_ANALYSIS_SQL,
    "inventory_summary": inventory_sql.INVENTORY_SUMMARY_SQL,
    "lost_revenue": inventory_sql.LOST_REVENUE_SQL,
    "stockout_from_snapshots": inventory_sql.STOCKOUT_FROM_SNAPSHOTS_SQL,
    "inventory_sales_correlation": inventory_sql.INVENTORY_SALES_CORRELATION_SQL,
    "validation_summary": reports_sql.VALIDATION_SUMMARY_SQL,
    "rejection_reasons_headers": reports_sql.REJECTION_REASONS_HEADERS_SQL,
    "rejection_reasons_lines": reports_sql.REJECTION_REASONS_LINES_SQL,
    "rejection_examples": reports_sql.REJECTION_EXAMPLES_SQL,
    "overall_quality": reports_sql.OVERALL_QUALITY_SQL,
    "sample_records": reports_sql.SAMPLE_RECORDS_SQL,
    "layer_row_counts": reports_sql.LAYER_ROW_COUNTS_SQL,
    "unprocessed_transactions": reports_sql.UNPROCESSED_TRANSACTIONS_SQL,
    "quarantine_history": reports_sql.QUARANTINE_HISTORY_SQL,
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, dataset):
    base = data_dir(dataset)
    assert_same(getattr(jobs, name)(spark, base), CASES[name], base, label=f"{name}@{dataset}")
