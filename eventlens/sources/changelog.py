"""Upsert topics read as tables, and tables written as upserts.

An upsert (changelog) topic carries keyed messages; the last message per key
wins and a message whose payload is null deletes the key.  "Last" is decided
by a unique, increasing sequence column such as the topic offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(changelog: DataFrame, keys: list[str], seq: str,
                  deleted: Column | None = None, keep_deletes: bool = False) -> DataFrame:
    """The last message per key by ``seq``; deletes removed unless ``keep_deletes``.

    Implemented as one aggregation with ``max_by`` so the shuffle carries a
    single partial row per key and map task, which absorbs hot keys.
    """
    payload = [c for c in changelog.columns if c not in keys]
    last = (changelog.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(seq)).alias("_last")))
    out = last.select(*keys, *[F.col("_last")[c].alias(c) for c in payload])
    if deleted is not None and not keep_deletes:
        out = out.filter(~deleted)
    return out


def upsert_records(df: DataFrame, keys: list[str], value_fields: list[str],
                   deleted: Column | None = None) -> DataFrame:
    """Encode rows as keyed JSON upserts: ``key`` holds the key fields, ``value`` the rest.

    Key fields are left out of the value.  Rows flagged by ``deleted`` get a
    null value, which is a tombstone for the key.
    """
    key = F.to_json(F.struct(*[F.col(k) for k in keys]))
    value = F.to_json(F.struct(*[F.col(v) for v in value_fields]))
    if deleted is not None:
        value = F.when(deleted, F.lit(None).cast("string")).otherwise(value)
    return df.select(key.alias("key"), value.alias("value"))


def read_upserts(records: DataFrame, key_schema: str, value_schema: str) -> DataFrame:
    """Decode the current records of :func:`upsert_records` back into rows; tombstones give none."""
    return (records.filter(F.col("value").isNotNull())
            .select(F.from_json("key", key_schema).alias("k"), F.from_json("value", value_schema).alias("v"))
            .select("k.*", "v.*"))
