"""Column functions: identifiers, dates, numbers, factors and features."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from viewcube.functions import factors as fx
from viewcube.functions import text as tx


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_format_imdb_id(spark):
    got = _one(spark, tx.format_imdb_id, ["123", "12345678", "tt42", "abc", " 77\t", ""])
    assert got == ["tt0000123", "tt12345678", "tt42", "abc", "tt0000077", None]


def test_parse_flexible_date(spark):
    values = ["03/04/2024", "2024-1-5", "January 5, 2024", "1850", "2024-02-30", "2024-01-15T10:00:00", "soon",
              "2024/11/26", "16-01-2019", "march  9,\t2021", None]
    got = _one(spark, tx.parse_flexible_date, values)
    assert got == [dt.date(2024, 4, 3), dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(1850, 1, 1),
                   dt.date(2024, 1, 1), dt.date(2024, 1, 1), None, dt.date(2024, 11, 26), dt.date(2019, 1, 16),
                   dt.date(2021, 3, 9), None]


def test_view_count_and_plain_number(spark):
    assert _one(spark, tx.view_count, ["1,200", "", "n/a", None, " 3 400 "]) == [1200.0, 0.0, None, None, 3400.0]
    assert _one(spark, tx.plain_number, ["1,500", "1500.0", " 15 ", "NaN", "n/a", "", "-2"]) == \
        [None, 1500.0, 15.0, None, None, None, -2.0]


def test_canonical_keys(spark):
    assert _one(spark, tx.canonical_country, ["united-states", "us", "GB", "", "hong-kong"]) == \
        ["US", "US", "GB", None, "HK"]
    assert _one(spark, tx.canonical_platform, ["Disney+", "disney-plus", "HBO Max", "Amazon Prime", "Apple TV+"]) == \
        ["disney_plus", "disney_plus", "max", "prime_video", "apple_tv_plus"]


def test_geopolitical_factor(spark):
    got = _one(spark, fx.geopolitical_factor, [0.0, 60.0, 100.0], "v double")
    assert got == [1.0, max(0.58, 1 - 0.42), max(0.58, 1 - 0.42)]


def test_event_factor(spark):
    df = spark.createDataFrame(
        [(["super_bowl", "christmas_day"], None), (["Super Bowl", "unknown_event"], None),
         (["olympics_opening"], "peacock"), ([], None), (None, None)],
        "e array<string>, p string",
    )
    plain = [r[0] for r in df.select(fx.event_factor("e")).collect()]
    assert plain[0] == pytest.approx(0.331925, rel=1e-12)
    assert plain[1] == pytest.approx(0.4675, rel=1e-12)
    assert plain[3] == 1.0 and plain[4] == 1.0
    with_platform = [r[0] for r in df.select(fx.event_factor("e", F.col("p"))).collect()]
    assert with_platform[2] == pytest.approx(1 - 0.38 * 0.85, rel=1e-12)


def test_temporal_decay_half_life(spark):
    df = spark.createDataFrame([(2.0, 0.15, 0.05), (1.0, 0.0, 0.1)], "w double, r double, f double")
    rows = df.select(fx.temporal_decay("w", "r", "f"), fx.half_life_weeks("r")).collect()
    assert rows[0][0] == pytest.approx(0.05 + 0.95 * math.exp(-0.3))
    assert rows[0][1] == pytest.approx(math.log(2) / 0.15)
    assert rows[1][1] is None
