"""Declared schemas of the raw shop logs.

Sources are always read with these schemas, never with inference, so a
changed or corrupt file fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG, INT, STR, DBL, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampType()

BEHAVIOR_LOG = _schema(("log_offset", LONG), ("user_id", LONG), ("item_id", LONG),
                       ("category_id", INT), ("behavior", STR), ("ts_s", LONG),
                       ("ingest_ms", LONG))
AD_CLICKS = _schema(("user_id", LONG), ("ad_id", LONG), ("province", STR), ("city", STR),
                    ("ts_s", LONG))
MARKETING_EVENTS = _schema(("user_id", LONG), ("behavior", STR), ("channel", STR),
                           ("ts_ms", LONG))
ORDER_EVENTS = _schema(("order_id", LONG), ("event_type", STR), ("tx_id", STR), ("ts_s", LONG))
RECEIPTS = _schema(("tx_id", STR), ("pay_channel", STR), ("ts_s", LONG))
SENSOR_LINES = _schema(("line_no", LONG), ("ingest_ms", LONG), ("value", STR))
TEXT_LINES = _schema(("line_no", LONG), ("ingest_ms", LONG), ("value", STR))
ACCESS_LOG = _schema(("kafka_offset", LONG), ("kafka_ts", TS), ("value", STR))
APP_USERS = _schema(("snapshot_ts", TS), ("user_id", STR), ("user_name", STR), ("user_age", INT))
APP_EVENTS = _schema(("user_id", STR), ("event_time", STR), ("event_type", STR),
                     ("product_id", INT))
PRICE_CHANGELOG = _schema(("kafka_offset", LONG), ("id", STR), ("total_price", DBL),
                          ("op_ts", TS), ("ingest_ts", TS))
PRICE_AVRO_TOPIC = _schema(("kafka_offset", LONG), ("kafka_ts", TS), ("key", T.BinaryType()), ("value", T.BinaryType()))
PRICE_LOOKUPS = _schema(("kafka_offset", LONG), ("id", STR), ("op_ts", TS), ("ingest_ts", TS))

# Fields of one page-access JSON message, all read as text.
ACCESS_FIELDS = ["user_id", "client_ip", "client_info", "pagecode", "access_time", "dt"]
# Alternative wire names accepted for access fields: alias -> canonical name.
ACCESS_ALIASES = {"userId": "user_id", "accessTime": "access_time"}

TABLES = {
    "behavior_log": BEHAVIOR_LOG,
    "ad_clicks": AD_CLICKS,
    "marketing_events": MARKETING_EVENTS,
    "order_events": ORDER_EVENTS,
    "receipts": RECEIPTS,
    "sensor_lines": SENSOR_LINES,
    "text_lines": TEXT_LINES,
    "access_log": ACCESS_LOG,
    "app_users": APP_USERS,
    "app_events": APP_EVENTS,
    "price_changelog": PRICE_CHANGELOG,
    "price_lookups": PRICE_LOOKUPS,
    "price_avro_topic": PRICE_AVRO_TOPIC,
}
