"""Inputs that the parsers must refuse or leave as they are; all made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.functions.text import tokens
from eventlens.sources.access import is_json_object
from eventlens.sources.sensors import sensor_quarantine


def test_sensor_lines_end_with_the_level(spark):
    lines = spark.createDataFrame([(1, 1, "a,12,5"), (2, 2, "a,12,5\r"), (3, 3, "a,12,5\n"), (4, 4, "a,12,5 ")],
                                  "line_no long, ingest_ms long, value string")
    assert {r.line_no for r in sensor_quarantine(lines).collect()} == {2, 3}


def test_only_a_trailing_run_of_separators_goes(spark):
    got = spark.range(1).select(tokens(F.lit("a, b,\r")), tokens(F.lit("a b, "))).first()
    assert got[0] == ["a", "", "b", "\r"] and got[1] == ["a", "b"]


def test_json_object_stands_alone(spark):
    values = ['{"user_id":"1"}', ' {} ', '{"user_id":"1"} garbage', '{"a":1}{"b":2}', '{"a":1},{"b":2}',
              "{'user_id':'1'}", """{"a":'x'}""", '{"a":"b\tc"}', '{"a":', "[1]", "", None]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(is_json_object("v")).collect()
    assert [r[0] for r in got] == [True, True] + [False] * 10
