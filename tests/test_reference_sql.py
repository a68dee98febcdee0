"""Every query with a SQL statement of its result must equal it, on clean and odd data."""

from __future__ import annotations

import pytest

from eventlens.plans import access, enrich, loads, marketing, orders, prices, sensors, shoppers, text, traffic
from tests.compare import assert_same

MODULES = [traffic, marketing, orders, sensors, prices, access, text, enrich, shoppers, loads]
FRAGMENTS = {"USER_HASH_SQL", "READINGS_SQL", "ACCESS_ROWS_SQL"}

CASES = [(m, name[: -len("_SQL")].lower())
         for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and name not in FRAGMENTS and not name.startswith("_")]


def test_every_sql_has_a_query():
    for module, fn in CASES:
        assert callable(getattr(module, fn)), fn


@pytest.mark.parametrize("module,fn", CASES, ids=[f for _, f in CASES])
def test_matches_sql_on_odd_data(spark, odd, module, fn):
    assert_same(getattr(module, fn)(spark, odd), odd, getattr(module, fn.upper() + "_SQL"))


@pytest.mark.parametrize("module,fn", CASES, ids=[f for _, f in CASES])
def test_matches_sql_on_small_data(spark, sf0001, module, fn):
    assert_same(getattr(module, fn)(spark, sf0001), sf0001, getattr(module, fn.upper() + "_SQL"))
