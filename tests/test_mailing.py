"""An interrupted mailing goes on with those who had no message yet."""

from shelfwise import jobs
from tests.compare import data_dir


def test_resumed_mailing(spark):
    base = data_dir("sf0.001")
    first = {(r.customer_id, r.points_earned) for r in jobs.notification_outbox(spark, base).collect()}
    done = {c for c, _ in first if c < "C0000000100"}
    sent = spark.createDataFrame([(c,) for c in done], "customer_id string")
    rest = [(r.customer_id, r.points_earned) for r in jobs.notification_outbox(spark, base, sent).collect()]
    assert len(rest) == len(set(rest)) and set(rest) == {m for m in first if m[0] not in done} and done
    everyone = spark.createDataFrame([(c,) for c, _ in first], "customer_id string")
    assert jobs.notification_outbox(spark, base, everyone).count() == 0
    waiting = jobs.delivery_warehouse(spark, base).read_batches("outbox", "notifications")
    assert waiting.count() == 0  # the batch's messages are replaced, not added to
