"""Parsing the raw water-level feed into typed readings.

A line is ``sensor_id,ts_ms,vc``.  It is a valid reading only when it splits
at commas into exactly three fields which, with surrounding spaces and tabs
removed, are a non-empty id, an optionally negative integer of 1-18 digits
(event time in epoch ms) and an optionally negative integer of 1-9 digits (the
level).  Everything else goes to the quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import millis_ts

TS_PATTERN = r"^-?[0-9]{1,18}\z"
LEVEL_PATTERN = r"^-?[0-9]{1,9}\z"


def _strip(c):
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")


def _parsed(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), ",", -1)
    sid, ts_txt, vc_txt = (_strip(F.get(parts, i)) for i in range(3))
    reason = (F.when(F.col("value").isNull(), "null_line")
              .when(F.size(parts) != 3, "field_count")
              .when(sid == "", "empty_sensor_id")
              .when(~ts_txt.rlike(TS_PATTERN), "bad_ts")
              .when(~vc_txt.rlike(LEVEL_PATTERN), "bad_level"))
    return lines.select("line_no", "ingest_ms", "value", sid.alias("sensor_id"),
                        ts_txt.alias("_ts"), vc_txt.alias("_vc"), reason.alias("reason"))


def sensor_readings(lines: DataFrame) -> DataFrame:
    """Valid readings: line_no, ingest_ms, sensor_id, ts_ms, vc, ts."""
    p = _parsed(lines).filter(F.col("reason").isNull())
    return p.select("line_no", "ingest_ms", "sensor_id",
                    F.col("_ts").cast("long").alias("ts_ms"),
                    F.col("_vc").cast("int").alias("vc"),
                    millis_ts(F.col("_ts").cast("long")).alias("ts"))


def sensor_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not valid readings: line_no, ingest_ms, raw text and reason."""
    return (_parsed(lines).filter(F.col("reason").isNotNull())
            .select("line_no", "ingest_ms", "value", "reason"))
