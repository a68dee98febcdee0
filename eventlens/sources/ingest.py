"""Typed ingest of the raw behaviour, ad-click, order and receipt logs.

Each ingest splits its input into valid rows and a quarantine: every input row
lands in exactly one of the two, so ``valid + quarantined == input``.  Values
are copied as stored (no trimming, no case change, repeats kept); only the
derived time columns are added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import seconds_ts, utc_date


def _first_null(fields: list[str]) -> Column:
    """Name of the first listed field that is null, or null when none is."""
    return F.coalesce(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])


def _all_present(fields: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in fields])


BEHAVIOR_REQUIRED = ["user_id", "item_id", "category_id", "behavior", "ts_s"]
AD_REQUIRED = ["user_id", "ad_id", "ts_s"]
ORDER_REQUIRED = ["order_id", "event_type", "ts_s"]


def behavior_rows(log: DataFrame) -> DataFrame:
    """Behaviour rows with every required field, plus their UTC event date."""
    return (log.filter(_all_present(BEHAVIOR_REQUIRED))
            .select("log_offset", "user_id", "item_id", "category_id", "behavior", "ts_s",
                    "ingest_ms", utc_date("ts_s").alias("event_date")))


def behavior_quarantine(log: DataFrame) -> DataFrame:
    """Behaviour rows missing a required field, with the first offending field."""
    return (log.filter(~_all_present(BEHAVIOR_REQUIRED))
            .withColumn("missing_field", _first_null(BEHAVIOR_REQUIRED)))


def ad_click_rows(log: DataFrame) -> DataFrame:
    """Ad clicks with user, ad and time present; province and city copied exactly."""
    return (log.filter(_all_present(AD_REQUIRED))
            .select("user_id", "ad_id", "province", "city", "ts_s",
                    seconds_ts("ts_s").alias("event_ts"), utc_date("ts_s").alias("event_date")))


def ad_click_quarantine(log: DataFrame) -> DataFrame:
    return log.filter(~_all_present(AD_REQUIRED)).withColumn("missing_field", _first_null(AD_REQUIRED))


def clean_tx_id(c: str = "tx_id") -> Column:
    """Transaction id with empty text read as none."""
    return F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c))


def order_rows(log: DataFrame) -> DataFrame:
    """Order events with order, type and time present; an empty tx_id becomes null."""
    return (log.filter(_all_present(ORDER_REQUIRED))
            .select("order_id", "event_type", clean_tx_id().alias("tx_id"), "ts_s",
                    seconds_ts("ts_s").alias("event_ts")))


def order_quarantine(log: DataFrame) -> DataFrame:
    return log.filter(~_all_present(ORDER_REQUIRED)).withColumn("missing_field", _first_null(ORDER_REQUIRED))


def _receipt_ok() -> Column:
    return F.col("tx_id").isNotNull() & (F.col("tx_id") != "") & F.col("ts_s").isNotNull()


def receipt_rows(log: DataFrame) -> DataFrame:
    """Receipts with a transaction id and a time, copied exactly."""
    return (log.filter(_receipt_ok())
            .select("tx_id", "pay_channel", "ts_s", seconds_ts("ts_s").alias("event_ts")))


def receipt_quarantine(log: DataFrame) -> DataFrame:
    return (log.filter(~F.coalesce(_receipt_ok(), F.lit(False)))
            .withColumn("reason", F.when(F.coalesce(F.col("tx_id"), F.lit("")) == "", "no_tx_id")
                        .otherwise("no_ts")))
