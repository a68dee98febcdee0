"""Marketing metrics: app-store actions per channel and ad clicks per province.

Groups are taken exactly as stored: case, surrounding spaces and nulls of the
grouping columns are kept, and a null province is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_date
from eventlens.operators.aggregates import count_by
from eventlens.operators.prefix import blocked_prefix, time_block
from eventlens.sources.ingest import ad_click_rows
from eventlens.sources.tables import read_table

# Event-time block widths of the running counts (one hour of events per block).
MARKETING_BLOCK_MS = 3_600_000
CLICK_BLOCK_S = 3_600


def _channel_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    m = read_table(spark, base_dir, "marketing_events")
    return (m.filter(F.col("channel").isNotNull())
            .select(F.concat(F.col("channel"), F.lit("_"), F.col("behavior")).alias("channel_behavior"),
                    "ts_ms"))


def channel_behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing actions per ``channel_behavior`` label."""
    return count_by(_channel_actions(spark, base_dir), ["channel_behavior"])


CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel || '_' || behavior AS channel_behavior, count(*) AS n
FROM marketing_events WHERE channel IS NOT NULL GROUP BY 1
"""


def running_channel_behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per action, its label's count of actions at or before its event time."""
    scanned = blocked_prefix(_channel_actions(spark, base_dir), ["channel_behavior"], ["ts_ms"],
                             time_block("ts_ms", MARKETING_BLOCK_MS), F.lit(1).cast("long"),
                             "sum", "n_so_far", ties=True)
    return scanned.select("channel_behavior", "ts_ms", F.col("n_so_far").cast("long"))


RUNNING_CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel || '_' || behavior AS channel_behavior, ts_ms,
       count(*) OVER (PARTITION BY channel || '_' || behavior ORDER BY ts_ms
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_so_far
FROM marketing_events WHERE channel IS NOT NULL
"""


def ad_clicks_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per (province, ad) as stored."""
    clicks = read_table(spark, base_dir, "ad_clicks").select("province", "ad_id")
    return count_by(clicks, ["province", "ad_id"], "clicks")


AD_CLICKS_BY_PROVINCE_SQL = """
SELECT province, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL
"""


def running_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per click, its (province, ad) group's clicks at or before its event time."""
    clicks = read_table(spark, base_dir, "ad_clicks").select("province", "ad_id", "ts_s")
    scanned = blocked_prefix(clicks, ["province", "ad_id"], ["ts_s"],
                             time_block("ts_s", CLICK_BLOCK_S), F.lit(1).cast("long"),
                             "sum", "clicks_so_far", ties=True)
    return scanned.select("province", "ad_id", "ts_s", F.col("clicks_so_far").cast("long"))


RUNNING_AD_CLICKS_SQL = """
SELECT province, ad_id, ts_s,
       count(*) OVER (PARTITION BY province, ad_id ORDER BY ts_s
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clicks_so_far
FROM ad_clicks
"""


def ad_click_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ad clicks with user, ad and time present, dated for partitioning."""
    return ad_click_rows(read_table(spark, base_dir, "ad_clicks"))


AD_CLICK_LOG_INGEST_SQL = """
SELECT user_id, ad_id, province, city, ts_s, to_timestamp(ts_s) AS event_ts,
       DATE '1970-01-01' + CAST(floor(ts_s / 86400) AS INTEGER) AS event_date
FROM ad_clicks WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
"""


# Clicks of one user on one ad that an advertiser pays for per day.
BILLED_A_DAY = 5


def user_clicks(clicks: DataFrame) -> DataFrame:
    """Per day, ad and user: rows received, and clicks left when re-sent rows count once.

    A re-sent click equals an earlier one in user, ad, province, city and time.
    """
    once = (clicks.groupBy("user_id", "ad_id", "province", "city", "ts_s").agg(F.count(F.lit(1)).alias("_rows")))
    return (once.groupBy(utc_date("ts_s").alias("event_date"), "ad_id", "user_id")
            .agg(F.sum("_rows").alias("received"), F.count(F.lit(1)).alias("clicks")))


def click_bill(users: DataFrame, limit: int = BILLED_A_DAY) -> DataFrame:
    """Clicks per day and ad by what happens to them: repeats, excess over a user's ``limit``, billable."""
    return users.groupBy("event_date", "ad_id").agg(
        F.sum("received").alias("clicks"), F.sum(F.col("received") - F.col("clicks")).alias("repeats"),
        F.sum(F.greatest(F.col("clicks") - limit, F.lit(0))).alias("excess"),
        F.sum(F.least(F.col("clicks"), F.lit(limit))).alias("billable"),
        F.count_if(F.col("clicks") > limit).alias("capped_users"))


def billable_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks to bill per day and ad, without re-sent clicks and those a user repeats too often."""
    return click_bill(user_clicks(read_table(spark, base_dir, "ad_clicks")))


_USER_CLICKS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ts_s / 86400) AS INTEGER) AS event_date, ad_id, user_id,
       sum(n) AS received, count(*) AS kept
FROM (SELECT user_id, ad_id, province, city, ts_s, count(*) AS n FROM ad_clicks GROUP BY ALL) GROUP BY ALL
"""

BILLABLE_AD_CLICKS_SQL = f"""
SELECT event_date, ad_id, CAST(sum(received) AS BIGINT) AS clicks, CAST(sum(received - kept) AS BIGINT) AS repeats,
       CAST(sum(greatest(kept - 5, 0)) AS BIGINT) AS excess, CAST(sum(least(kept, 5)) AS BIGINT) AS billable,
       count(*) FILTER (kept > 5) AS capped_users
FROM ({_USER_CLICKS_SQL}) GROUP BY ALL
"""


def capped_ad_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output of the billing: users with more clicks on an ad in a day than are billed."""
    users = user_clicks(read_table(spark, base_dir, "ad_clicks"))
    return users.filter(F.col("clicks") > BILLED_A_DAY).select("event_date", "ad_id", "user_id", "clicks")


CAPPED_AD_USERS_SQL = f"""
SELECT event_date, ad_id, user_id, kept AS clicks FROM ({_USER_CLICKS_SQL}) WHERE kept > 5
"""
