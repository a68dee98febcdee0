"""Order monitoring: typed order and receipt logs, payment deadlines, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_date
from eventlens.operators.patterns import followed_by
from eventlens.sources.ingest import clean_tx_id, order_rows, receipt_rows
from eventlens.sources.tables import read_table

PAY_WITHIN_S = 900


def order_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order events; an empty transaction id becomes null."""
    return order_rows(read_table(spark, base_dir, "order_events"))


ORDER_LOG_INGEST_SQL = """
SELECT order_id, event_type, CASE WHEN tx_id = '' THEN NULL ELSE tx_id END AS tx_id, ts_s,
       to_timestamp(ts_s) AS event_ts
FROM order_events WHERE order_id IS NOT NULL AND event_type IS NOT NULL AND ts_s IS NOT NULL
"""


def receipt_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed receipts with a transaction id and a time."""
    return receipt_rows(read_table(spark, base_dir, "receipts"))


RECEIPT_LOG_INGEST_SQL = """
SELECT tx_id, pay_channel, ts_s, to_timestamp(ts_s) AS event_ts
FROM receipts WHERE tx_id IS NOT NULL AND tx_id <> '' AND ts_s IS NOT NULL
"""


def pay_monitor(orders: DataFrame, within: int = PAY_WITHIN_S) -> DataFrame:
    """Every create with its payment within ``within`` seconds, or a timeout at the deadline."""
    events = orders.select("order_id", "event_type", "ts_s")
    matched = followed_by(events, ["order_id"], "ts_s", F.col("event_type") == "create",
                          F.col("event_type") == "pay", within)
    return matched.select("order_id", F.col("ts_s").alias("create_ts_s"),
                          F.col("then_ts").alias("pay_ts_s"),
                          F.col("deadline_ts").alias("deadline_ts_s"),
                          F.when(F.col("matched"), "paid").otherwise("timeout").alias("status"))


def order_pay_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per created order: paid within 15 minutes, or timed out at the deadline."""
    return pay_monitor(read_table(spark, base_dir, "order_events"))


ORDER_PAY_MONITOR_SQL = """
WITH c AS (SELECT order_id, ts_s FROM order_events WHERE event_type = 'create'),
p AS (SELECT order_id, ts_s FROM order_events WHERE event_type = 'pay'),
m AS (SELECT c.order_id, c.ts_s AS create_ts_s,
             (SELECT min(p.ts_s) FROM p WHERE p.order_id = c.order_id AND p.ts_s >= c.ts_s) AS nxt
      FROM c)
SELECT order_id, create_ts_s, CASE WHEN nxt - create_ts_s < 900 THEN nxt END AS pay_ts_s,
       create_ts_s + 900 AS deadline_ts_s,
       CASE WHEN nxt - create_ts_s < 900 THEN 'paid' ELSE 'timeout' END AS status
FROM m
"""


def reconcile(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments matched with receipts on equal tx_id, in any arrival order."""
    p = payments.select("order_id", "tx_id", F.col("ts_s").alias("pay_ts_s"))
    r = receipts.select("tx_id", F.col("ts_s").alias("receipt_ts_s"), "pay_channel")
    return p.join(r, on="tx_id", how="inner").select(
        "order_id", "tx_id", "pay_ts_s", "receipt_ts_s", "pay_channel")


def order_receipt_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (payment, receipt) pair with equal transaction id."""
    orders = read_table(spark, base_dir, "order_events")
    pays = orders.filter((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()
                         & (F.col("tx_id") != ""))
    return reconcile(pays, read_table(spark, base_dir, "receipts"))


ORDER_RECEIPT_RECONCILIATION_SQL = """
SELECT o.order_id, o.tx_id, o.ts_s AS pay_ts_s, r.ts_s AS receipt_ts_s, r.pay_channel
FROM order_events o JOIN receipts r ON o.tx_id = r.tx_id
WHERE o.event_type = 'pay' AND o.tx_id IS NOT NULL AND o.tx_id <> ''
"""


def paid_order_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders paid in time, with the channel of a matching receipt (null when none)."""
    orders = read_table(spark, base_dir, "order_events")
    paid = (pay_monitor(orders).filter(F.col("status") == "paid")
            .groupBy("order_id").agg(F.min("pay_ts_s").alias("pay_ts_s")))
    pay_tx = (orders.filter(F.col("event_type") == "pay")
              .groupBy("order_id", F.col("ts_s").alias("pay_ts_s"))
              .agg(F.min("tx_id").alias("tx_id")))
    channels = (read_table(spark, base_dir, "receipts").groupBy("tx_id")
                .agg(F.min("pay_channel").alias("pay_channel")))
    return (paid.join(pay_tx, on=["order_id", "pay_ts_s"], how="left")
            .join(channels, on="tx_id", how="left")
            .select("order_id", "pay_ts_s", "tx_id", "pay_channel"))


PAID_ORDER_CHANNELS_SQL = f"""
WITH mon AS ({ORDER_PAY_MONITOR_SQL}),
paid AS (SELECT order_id, min(pay_ts_s) AS pay_ts_s FROM mon WHERE status = 'paid' GROUP BY 1),
tx AS (SELECT p.order_id, p.pay_ts_s, min(o.tx_id) AS tx_id FROM paid p
       LEFT JOIN order_events o ON o.order_id = p.order_id AND o.ts_s = p.pay_ts_s
                                AND o.event_type = 'pay'
       GROUP BY 1, 2),
ch AS (SELECT tx_id, min(pay_channel) AS pay_channel FROM receipts GROUP BY 1)
SELECT tx.order_id, tx.pay_ts_s, tx.tx_id, ch.pay_channel FROM tx LEFT JOIN ch ON ch.tx_id = tx.tx_id
"""


def unmatched(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments whose transaction no receipt has, and receipts whose transaction no payment has."""
    tx = clean_tx_id().alias("tx_id")
    pays = orders.filter(F.col("event_type") == "pay").select("order_id", tx, "ts_s").distinct()
    got = receipts.select(tx, "ts_s", "pay_channel").distinct()
    missing_receipt = pays.join(got, "tx_id", "left_anti").select(
        F.lit("missing_receipt").alias("kind"), "order_id", "tx_id", "ts_s",
        F.lit(None).cast("string").alias("pay_channel"))
    missing_payment = got.join(pays, "tx_id", "left_anti").select(
        F.lit("missing_payment").alias("kind"), F.lit(None).cast("long").alias("order_id"), "tx_id", "ts_s",
        "pay_channel")
    return missing_receipt.unionByName(missing_payment)


def payment_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments without a receipt and receipts without a payment, each exception once."""
    return unmatched(read_table(spark, base_dir, "order_events"), read_table(spark, base_dir, "receipts"))


PAYMENT_EXCEPTIONS_SQL = """
WITH p AS (SELECT DISTINCT order_id, nullif(tx_id, '') AS tx_id, ts_s FROM order_events WHERE event_type = 'pay'),
r AS (SELECT DISTINCT nullif(tx_id, '') AS tx_id, ts_s, pay_channel FROM receipts)
SELECT 'missing_receipt' AS kind, order_id, tx_id, ts_s, NULL AS pay_channel FROM p
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.tx_id = p.tx_id)
UNION ALL
SELECT 'missing_payment', NULL, tx_id, ts_s, pay_channel FROM r
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.tx_id = r.tx_id)
"""


def order_outcomes(orders: DataFrame, receipts: DataFrame, within: int = PAY_WITHIN_S) -> DataFrame:
    """What became of the orders created each day, and the median time to their payment.

    An order counts once, from its first create; the first payment since then decides.  Payments
    meet receipts by transaction before they meet their order, so only one row per order is carried on.
    """
    kind = F.col("event_type")
    created = (orders.filter(kind.isin("create", "cancel")).groupBy("order_id")
               .agg(F.min(F.when(kind == "create", F.col("ts_s"))).alias("_created"),
                    F.max(kind == "cancel").alias("_cancelled")).filter(F.col("_created").isNotNull()))
    pays = orders.filter(kind == "pay").select("order_id", clean_tx_id().alias("tx_id"), "ts_s")
    # Some payment since creation has a receipt exactly when the last one with a receipt came since then.
    receipted = (pays.join(receipts.select("tx_id"), "tx_id", "left_semi").groupBy("order_id")
                 .agg(F.max("ts_s").alias("_receipted")))
    paid = (created.join(pays.select("order_id", "ts_s").distinct(), "order_id")
            .filter(F.col("ts_s") >= F.col("_created")).groupBy("order_id").agg(F.min("ts_s").alias("_paid")))
    wait = F.col("_paid") - F.col("_created")
    return (created.join(paid, "order_id", "left").join(receipted, "order_id", "left")
            .groupBy(utc_date("_created").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(wait < within).alias("paid_in_time"),
                 F.count_if(wait >= within).alias("paid_late"),
                 F.count_if(wait.isNull() & F.col("_cancelled")).alias("cancelled"),
                 F.count_if(wait.isNull() & ~F.col("_cancelled")).alias("unpaid"),
                 F.count_if(F.col("_receipted") >= F.col("_created")).alias("confirmed"),
                 F.median(wait).alias("median_pay_s")))


def daily_order_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of each day by outcome: paid in time, paid late, cancelled or unpaid."""
    return order_outcomes(read_table(spark, base_dir, "order_events"), read_table(spark, base_dir, "receipts"))


DAILY_ORDER_OUTCOMES_SQL = """
WITH c AS (SELECT order_id, min(ts_s) AS t FROM order_events WHERE event_type = 'create' GROUP BY 1),
o AS (SELECT c.order_id, t,
             (SELECT min(ts_s) FROM order_events p WHERE p.order_id = c.order_id AND event_type = 'pay' AND ts_s >= t) - t AS wait,
             EXISTS (SELECT 1 FROM order_events x WHERE x.order_id = c.order_id AND event_type = 'cancel') AS gone,
             EXISTS (SELECT 1 FROM order_events p WHERE p.order_id = c.order_id AND event_type = 'pay' AND ts_s >= t
                     AND tx_id <> '' AND tx_id IN (SELECT tx_id FROM receipts WHERE tx_id IS NOT NULL)) AS proven FROM c)
SELECT DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS order_date, count(*) AS orders,
       count(*) FILTER (wait < 900) AS paid_in_time, count(*) FILTER (wait >= 900) AS paid_late,
       count(*) FILTER (wait IS NULL AND gone) AS cancelled, count(*) FILTER (wait IS NULL AND NOT gone) AS unpaid,
       count(*) FILTER (proven) AS confirmed, CAST(median(wait) AS DOUBLE) AS median_pay_s
FROM o GROUP BY 1
"""
