"""Jobs judge a delivery once, and whole rows aren't shuffled to look up masters."""

import pytest

from shelfwise import jobs
from shelfwise.operators import quality
from shelfwise.plans import ingest as ingest_plan
from tests.compare import data_dir


def test_rows_are_shuffled_by_transaction_only(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    inputs = jobs._inputs(spark, data_dir("sf0.001"))
    # Masters without a known size, as large ones are.
    for name in ("stores", "products", "customers"):
        master = getattr(inputs, name)
        setattr(inputs, name, spark.createDataFrame(master.rdd, master.schema))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60000")
    try:
        result = ingest_plan.ingest(inputs)
        for rows in (result.tagged_headers, result.tagged_lines):
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "hashpartitioning(transaction_id" in plan
            for key in ("store_id", "customer_id", "product_id", "line_item_id"):
                assert f"hashpartitioning({key}" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", ["overall_quality", "validation_summary"])
def test_counts_read_the_written_verdicts_of_headers(spark, job):
    files = getattr(jobs, job)(spark, data_dir("sf0.001")).inputFiles()
    assert any("header-verdicts" in f for f in files) and not any("store_sales_header" in f for f in files)


@pytest.mark.parametrize("job", ["promotion_recommendation", "export_results_json"])
def test_headers_are_judged_once(spark, job, monkeypatch):
    calls, tag = [], quality.tag_headers
    monkeypatch.setattr(quality, "tag_headers", lambda facts: calls.append(1) or tag(facts))
    getattr(jobs, job)(spark, data_dir("sf0.001"))
    assert len(calls) == 1


def test_tasks_that_count_keys_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_PER_TASK", 50)
    found = quality.repeated_keys(spark.range(100).union(spark.range(99)).union(spark.sql("select null union all select null")), "id")
    assert len(found.inputFiles()) > 2
    assert sorted(map(tuple, found.collect())) == [(i, 2) for i in range(99)]


@pytest.mark.parametrize("job", ["top_products", "promotion_lift", "baseline_sales", "sample_records", "inventory_summary", "layer_row_counts"])
def test_judged_lines_are_not_written_whole(spark, job, monkeypatch):
    written, write = [], ingest_plan.materialize
    monkeypatch.setattr(ingest_plan, "materialize", lambda df, label: written.append(df.columns) or write(df, label))
    getattr(jobs, job)(spark, data_dir("sf0.001"))
    assert not [columns for columns in written if "line_item_id" in columns]


def test_staged_sales_equal_those_of_all_outputs(spark):
    inputs = jobs._inputs(spark, data_dir("odd"))
    whole, headers, lines = ingest_plan.ingest(inputs), ["store_id", "total_amount"], ["product_id", "line_item_amount"]
    for written in (None, lines):
        some = ingest_plan.staged_sales(inputs, headers, written)
        for got, expected, columns in ((some.staged_headers, whole.staged_headers, headers), (some.staged_lines, whole.staged_lines, lines)):
            rows = lambda df: sorted(map(str, df.select("transaction_id", *columns).collect()))
            assert rows(got) == rows(expected) != []
