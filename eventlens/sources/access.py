"""Decoding the page-access JSON topic.

Every message should be one JSON object.  Known fields are read as text,
alias wire names fill in for absent canonical names, unknown fields are
ignored, and a message that is not a complete JSON object is corrupt and goes
to the quarantine with its offset and raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import parse_utc
from eventlens.schemas import ACCESS_ALIASES, ACCESS_FIELDS


def is_json_object(c: str | Column) -> Column:
    """True when the text is one complete JSON object and nothing else.

    The strict parser refuses single quotes and raw control characters but stops after the first
    object, so the text must also be the only element of an array.
    """
    c = F.col(c) if isinstance(c, str) else c
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(c).isNotNull() & alone & F.try_parse_json(c).isNotNull(), F.lit(False))


def normalize_json(df: DataFrame, col: str, fields: list[str],
                   aliases: dict[str, str]) -> DataFrame:
    """Extract ``fields`` (as text) from a JSON column, accepting alias names.

    The canonical name wins; its alias is used when the canonical field is
    missing or null.  Returns the original columns plus one column per field.
    """
    wire = list(fields) + [a for a in aliases if a not in fields]
    ddl = ", ".join(f"`{n}` string" for n in wire)
    parsed = F.from_json(F.col(col), ddl)
    out = {}
    for name in fields:
        candidates = [parsed[name]] + [parsed[a] for a, canon in aliases.items() if canon == name]
        out[name] = F.coalesce(*candidates) if len(candidates) > 1 else candidates[0]
    return df.select("*", *[c.alias(n) for n, c in out.items()])


def access_rows(topic: DataFrame) -> DataFrame:
    """Typed access rows: one per well-formed message, re-sent ones included."""
    good = topic.filter(is_json_object("value"))
    rows = normalize_json(good, "value", ACCESS_FIELDS, ACCESS_ALIASES)
    return rows.select("kafka_offset", "kafka_ts", "user_id", "client_ip", "client_info",
                       "pagecode", parse_utc("access_time").alias("access_time"), "dt")


def access_corrupt(topic: DataFrame) -> DataFrame:
    """Messages that are not complete JSON objects: offset, arrival time and raw text."""
    return (topic.filter(~F.coalesce(is_json_object("value"), F.lit(False)))
            .select("kafka_offset", "kafka_ts", F.col("value").alias("raw_value")))
