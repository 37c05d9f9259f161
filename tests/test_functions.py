"""Column functions: exact rounding, strict parsing, time zones, JSON tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import columns as C


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_round_to_long_rounds_half_to_even(spark):
    df = spark.createDataFrame([(4027681845999.9995,), (2.5,), (3.5,), (-2.5,), (None,)], "x double")
    got = [r.v for r in df.select(C.round_to_long("x").alias("v")).collect()]
    assert got == [4027681846000, 2, 4, -2, None]


def test_epoch_ms_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one(spark, C.epoch_ms_to_utc(F.lit(1717372800000))) == dt.datetime(2024, 6, 3, 0, 0)
            assert one(spark, C.epoch_ms_utc_date(F.lit(1717459199999))) == dt.date(2024, 6, 3)
            assert one(spark, C.utc_midnight("2024-06-03")) == dt.datetime(2024, 6, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_strict_date_rejects_bad_text(spark):
    assert one(spark, C.strict_date(F.lit("2024-02-29"))) == dt.date(2024, 2, 29)
    with pytest.raises(Exception):
        one(spark, C.strict_date(F.lit("2024-02-30")))
    with pytest.raises(Exception):
        one(spark, C.strict_date(F.lit("03/01/2024")))


def test_observation_value_marker_and_strictness(spark):
    assert one(spark, C.observation_value(F.lit("."))) is None
    assert one(spark, C.observation_value(F.lit("4.05"))) == 4.05
    assert one(spark, C.observation_value(F.lit("0"))) == 0.0
    with pytest.raises(Exception):
        one(spark, C.observation_value(F.lit("n/a")))


def test_london_date_follows_daylight_saving(spark):
    winter = F.lit("2024-01-15 23:30:00").cast("timestamp_ntz")
    summer = F.lit("2024-06-30 23:30:00").cast("timestamp_ntz")
    assert one(spark, C.london_date(winter)) == dt.date(2024, 1, 15)
    assert one(spark, C.london_date(summer)) == dt.date(2024, 7, 1)


def test_snapshot_label(spark):
    label = C.snapshot_label(F.lit("ABC"), F.lit("EARNINGS"), F.lit("2024-07-01").cast("date"))
    assert one(spark, label) == "ABC_EARNINGS2024-07-01"


@pytest.mark.parametrize(
    "text,obj,valid",
    [('{"a": 1}', True, True), ("{}", True, True), ("[1, 2]", False, True), ('"x"', False, True),
     ("not json", False, False), ("", False, False), (None, False, False)],
)
def test_json_tests(spark, text, obj, valid):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(C.is_json_object("t").alias("o"), C.parses_as_json("t").alias("v")).first()
    assert (row.o, row.v) == (obj, valid)


def test_http_ok(spark):
    df = spark.createDataFrame([(200,), (299,), (300,), (404,), (199,)], "s int")
    assert [r.v for r in df.select(C.http_ok("s").alias("v")).collect()] == [True, True, False, False, False]
