"""Loading the raw logs into typed tables, with a daily account of every row, and how late rows arrive."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import utc_date
from eventlens.operators.prefix import blocked_prefix, tasks_for, time_block
from eventlens.plans.access import ACCESS_ROWS_SQL, access_log_ingest
from eventlens.plans.sensors import READINGS_SQL, sensor_feed_ingest
from eventlens.session import checkpoint_dir
from eventlens.sources import ingest
from eventlens.sources.sinks import write_table
from eventlens.sources.tables import read_table

# Log: typed rows, quarantine, partition columns, and columns in which a re-sent row may differ.
LOGS = {
    "behavior_log": (ingest.behavior_rows, ingest.behavior_quarantine, ["event_date"], ["log_offset", "ingest_ms"]),
    "ad_clicks": (ingest.ad_click_rows, ingest.ad_click_quarantine, ["event_date"], []),
    "order_events": (ingest.order_rows, ingest.order_quarantine, None, []),
    "receipts": (ingest.receipt_rows, ingest.receipt_quarantine, None, []),
}


def load_logs(spark: SparkSession, base_dir: str, target: str) -> None:
    """Append each log's valid rows to ``target``/<log> and the others to ``target``/<log>_quarantine."""
    for name, (rows, quarantine, partition_by, _) in LOGS.items():
        log = read_table(spark, base_dir, name)
        write_table(rows(log), f"{target}/{name}", partition_by)
        write_table(quarantine(log), f"{target}/{name}_quarantine")


def load_account(log: DataFrame, name: str, rejected: DataFrame, sent_columns: list[str]) -> DataFrame:
    """Rows of one log read, loaded, quarantined and repeated per event date.

    ``rejected`` is the log's quarantine.  Equal rows are counted first, so a row that was sent
    very often is one row in the shuffle.
    """
    compared = [c for c in log.columns if c not in sent_columns]

    def counted(df: DataFrame) -> DataFrame:
        return df.groupBy(*compared).agg(F.count(F.lit(1)).alias("_n"))

    every = counted(log).select(utc_date("ts_s").alias("event_date"), F.col("_n").alias("_read"),
                                (F.col("_n") - 1).alias("_again"), F.lit(0).alias("_bad"))
    bad = counted(rejected).select(utc_date("ts_s").alias("event_date"), F.lit(0).alias("_read"),
                                   (1 - F.col("_n")).alias("_again"), F.col("_n").alias("_bad"))
    return (every.unionByName(bad).groupBy("event_date")
            .agg(F.sum("_read").alias("rows_read"), F.sum(F.col("_read") - F.col("_bad")).alias("rows_loaded"),
                 F.sum("_bad").alias("rows_quarantined"), F.sum("_again").alias("rows_repeated"))
            .select(F.lit(name).alias("log_name"), "*"))


def raw_log_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the four raw logs into a new folder of typed tables and account for every row."""
    load_logs(spark, base_dir, f"{checkpoint_dir(spark).rstrip('/')}/loads/{uuid.uuid4().hex}")
    logs = {name: read_table(spark, base_dir, name) for name in LOGS}
    return reduce(DataFrame.unionByName, (
        load_account(log, name, LOGS[name][1](log), LOGS[name][3]) for name, log in logs.items()))


def _account_sql(name: str, ok: str, columns: str) -> str:
    return f"""
SELECT '{name}' AS log_name, DATE '1970-01-01' + CAST(floor(ts_s / 86400) AS INTEGER) AS event_date,
       count(*) AS rows_read, count(*) FILTER ({ok}) AS rows_loaded,
       count(*) - count(*) FILTER ({ok}) AS rows_quarantined,
       count(*) FILTER ({ok}) - count(DISTINCT ({columns})) FILTER ({ok}) AS rows_repeated
FROM {name} GROUP BY ALL"""


RAW_LOG_LOAD_REPORT_SQL = " UNION ALL ".join([
    _account_sql("behavior_log", "user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL "
                 "AND behavior IS NOT NULL AND ts_s IS NOT NULL", "user_id, item_id, category_id, behavior, ts_s"),
    _account_sql("ad_clicks", "user_id IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL",
                 "user_id, ad_id, province, city, ts_s"),
    _account_sql("order_events", "order_id IS NOT NULL AND event_type IS NOT NULL AND ts_s IS NOT NULL",
                 "order_id, event_type, tx_id, ts_s"),
    _account_sql("receipts", "tx_id IS NOT NULL AND tx_id <> '' AND ts_s IS NOT NULL", "tx_id, pay_channel, ts_s"),
])


LAG_BLOCK = 10_000_000  # arrivals of ten seconds, in microseconds
LAG_ROWS_PER_TASK = 250_000


def arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of all timed logs as log_name, arrival (microseconds and place) and event time (ms and the rest in us)."""
    def log(name: str, rows: DataFrame, ms: Column, us: Column, arrived: Column, place: str) -> DataFrame:
        return rows.select(F.lit(name).alias("log_name"), arrived.alias("arrived"), F.col(place).alias("place"),
                           F.struct(ms.cast("long").alias("ms"), us.cast("long").alias("us")).alias("event"))

    def stamped(name: str, rows: DataFrame, time: str, arrived: str) -> DataFrame:
        us = F.unix_micros(time)
        return log(name, rows.filter(F.col(time).isNotNull()), F.floor(us / 1000), F.pmod(us, F.lit(1000)),
                   F.unix_micros(arrived), "kafka_offset")

    none, ingested = F.lit(0), F.col("ingest_ms") * 1000
    return reduce(DataFrame.unionByName, [
        log("behavior_log", read_table(spark, base_dir, "behavior_log"), F.col("ts_s") * 1000, none, ingested, "log_offset"),
        log("sensor_lines", sensor_feed_ingest(spark, base_dir), F.col("ts_ms"), none, ingested, "line_no"),
        stamped("access_log", access_log_ingest(spark, base_dir), "access_time", "kafka_ts"),
        stamped("price_changelog", read_table(spark, base_dir, "price_changelog"), "op_ts", "ingest_ts"),
        stamped("price_lookups", read_table(spark, base_dir, "price_lookups"), "op_ts", "ingest_ts")])


def delay_report(rows: DataFrame) -> DataFrame:
    """How far rows arrive behind the newest event time before them, and the delays that keep most of them.

    The newest time so far comes from a scan in blocks of arrival.  Rows then shrink to counts per
    millisecond of lag, so the delays are exact and only distinct lags are put in order.  Rows are counted
    first, so a task sorts no more of them when the logs grow.
    """
    tasks = tasks_for(rows, LAG_ROWS_PER_TASK, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # As one number, the newest time of a block is found without sorting.  Far-off times in microseconds exceed a long.
    event = F.col("event.ms").cast("decimal(19,0)") * 1000 + F.col("event.us")
    newest = blocked_prefix(rows.withColumn("event", event), ["log_name"], ["arrived", "place"], time_block("arrived", LAG_BLOCK),
                            F.col("event"), "max", "newest", inclusive=False, tasks=tasks)
    behind = F.when(F.col("newest") > F.col("event"), F.floor((F.col("newest") - F.col("event")) / 1000).cast("long")).otherwise(0)
    lags = newest.groupBy("log_name", behind.alias("lag")).agg(F.count(F.lit(1)).alias("rows"))
    log = Window.partitionBy("log_name")
    kept = lags.withColumn("kept", F.sum("rows").over(log.orderBy("lag"))).withColumn("n", F.sum("rows").over(log))

    def late(ms: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("lag") > ms, F.col("rows"))), F.lit(0))

    def delay(part: int) -> Column:
        return F.min(F.when(F.col("kept") * 1000 >= F.col("n") * part, F.col("lag")))

    return kept.groupBy("log_name").agg(
        F.sum("rows").alias("n"), late(0).alias("late_n"), late(5000).alias("over_5s_n"),
        delay(990).alias("delay_99_ms"), delay(999).alias("delay_999_ms"), F.max("lag").alias("delay_max_ms"))


def watermark_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late rows arrive in each log, and how long a stream must wait to keep 99 %, 99.9 % or all."""
    return delay_report(arrivals(spark, base_dir))


WATERMARK_DELAY_REPORT_SQL = f"""
WITH r AS (
  SELECT 'behavior_log' AS log_name, ts_s::HUGEINT * 1000000 AS t, ingest_ms * 1000 AS a, log_offset AS o FROM behavior_log
  UNION ALL SELECT 'sensor_lines', ts_ms::HUGEINT * 1000, ingest_ms * 1000, line_no FROM ({READINGS_SQL})
  UNION ALL SELECT 'access_log', epoch_us(access_time), epoch_us(kafka_ts), kafka_offset FROM ({ACCESS_ROWS_SQL})
            WHERE access_time IS NOT NULL
  UNION ALL SELECT 'price_changelog', epoch_us(op_ts), epoch_us(ingest_ts), kafka_offset FROM price_changelog
  UNION ALL SELECT 'price_lookups', epoch_us(op_ts), epoch_us(ingest_ts), kafka_offset FROM price_lookups WHERE op_ts IS NOT NULL),
m AS (SELECT log_name, t, max(t) OVER (PARTITION BY log_name ORDER BY a, o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM r),
l AS (SELECT log_name, CAST(greatest(coalesce(top - t, 0), 0) // 1000 AS BIGINT) AS lag FROM m)
SELECT log_name, count(*) AS n, count(*) FILTER (lag > 0) AS late_n, count(*) FILTER (lag > 5000) AS over_5s_n,
       quantile_disc(lag, 0.99) AS delay_99_ms, quantile_disc(lag, 0.999) AS delay_999_ms, max(lag) AS delay_max_ms
FROM l GROUP BY log_name
"""
