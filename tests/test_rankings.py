"""Rankings of sliding windows count few items and still equal a full count."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.operators.ranking import contenders
from eventlens.plans import traffic
from tests.compare import assert_same


def busy_log(folder: str, items: list) -> str:
    """Made-up views of ``items`` in two busy spells: the first ones lead, some rows come late, some twice."""
    dice, rows = random.Random(7), []
    for start, length in ((0, 21_000), (40_000, 9_000)):
        for _ in range(length):
            at = 1_772_409_600 + start + dice.randrange(length)
            late = dice.choice([0] * 20 + [600, 4_000, 9_000])
            row = {"user_id": 1, "item_id": items[int(len(items) * dice.random() ** 6)], "category_id": 1,
                   "behavior": dice.choice(["pv"] * 9 + ["buy"]), "ts_s": at, "ingest_ms": (at + late) * 1000}
            rows += [row] * dice.choice([1] * 9 + [2])
    table = pa.Table.from_pylist([{"log_offset": i} | row for i, row in enumerate(rows)])
    pq.write_table(table, os.path.join(folder, "behavior_log.parquet"))
    return folder


@pytest.mark.parametrize("items", [[*range(3000)], [*range(5)], [7, None, 3, 4, None, *range(10, 500)]], ids=["many", "few", "unknown"])
def test_hot_items_of_a_busy_log(spark, scratch, items):
    folder = busy_log(scratch, items)
    assert assert_same(traffic.hot_items_top3(spark, folder), folder, traffic.HOT_ITEMS_TOP3_SQL.replace(
        "views DESC, item_id)", "views DESC, item_id NULLS FIRST)")) > 300


@pytest.mark.parametrize("items", [[*range(3000)], [*range(5)]], ids=["many", "few"])
def test_revised_rankings_of_a_busy_log(spark, scratch, items):
    folder = busy_log(scratch, items)
    assert assert_same(traffic.hot_items_top3_revisions(spark, folder), folder, traffic.HOT_ITEMS_TOP3_REVISIONS_SQL) > 300


def test_only_items_that_can_lead_are_counted_per_window(spark):
    # Four items have two views in every pane of eight blocks; a hundred others have one view in the middle.
    leaders = [(item, pane, 2) for item in range(4) for pane in range(48)]
    panes = spark.createDataFrame(leaders + [(item, 24, 1) for item in range(100, 200)], "item long, pane long, n long")
    kept = contenders(panes, panes, ["item"], "pane", "n", 12, 3)
    assert sorted(map(tuple, kept.collect())) == sorted(leaders)
    # Nothing is known where a neighbouring block is empty, so every item stays.
    rare = spark.createDataFrame([(9, 2, 1), (9, 46, 1), (9, 90, 1), (9, None, 1)], "item long, pane long, n long")
    assert contenders(panes.union(rare), panes, ["item"], "pane", "n", 12, 3).filter("item = 9").count() == 4
