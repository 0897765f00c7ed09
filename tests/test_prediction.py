"""Factor model: the recorded demo prediction and the zero-availability case."""

import datetime as dt

import pytest

from viewcube.operators import predict
from viewcube.sources import params

DOCS = "doc_name string, body string"
CONTEXT = (
    "region string, context_date date, active_events array<string>, heating_degree_days double, "
    "cooling_degree_days double, precipitation_ratio double, avg_daylight_hours double, epidemic_severity double, "
    "quarantine_stringency double, flu_severity double, cci_change double, unemployment_change double, "
    "inflation_rate double, geopolitical_risk_index double, four_k_share double"
)
TITLES = (
    "title_uid string, primary_genre string, platform string, premiere_date date, runtime_minutes double, "
    "is_original boolean, is_exclusive boolean"
)


def _inputs(spark, docs_rows):
    titles = spark.createDataFrame(
        [("demo", "drama", "netflix", dt.date(2025, 10, 1), 50.0, True, True)], TITLES)
    base = spark.createDataFrame([("demo", 5_000_000.0)], "title_uid string, base_views double")
    ctx = spark.createDataFrame(
        [("US", dt.date(2026, 1, 15), [], 800.0, 0.0, 0.35, 10.0, 0.0, 0.0, 1.2, -5.0, 0.2, 3.5, 25.0, 0.42),
         # a later context row must not be chosen
         ("US", dt.date(2026, 2, 15), ["super_bowl"], 0.0, 0.0, 0.0, 12.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.35)],
        CONTEXT)
    docs = spark.createDataFrame(docs_rows, DOCS)
    return titles, base, ctx, docs


def _predict(spark, docs_rows):
    titles, base, ctx, docs = _inputs(spark, docs_rows)
    return predict.predict_views(
        titles, base, ctx, params.load_genre_decay(spark, docs), params.load_availability(docs),
        params.load_genre_affinity(docs), "US", dt.date(2026, 1, 15),
    ).collect()


def test_demo_prediction_matches_recorded_report(spark):
    (row,) = _predict(spark, [])
    assert row.views == pytest.approx(1662297.0432125872, rel=1e-12)
    assert row.hours == pytest.approx(1385247.5360104893, rel=1e-12)
    assert row.platform_factor == pytest.approx(1.7749497651380597, rel=1e-12)
    assert row.adjustment_decay == pytest.approx(0.2231332008770776, rel=1e-12)
    assert row.low == pytest.approx(1579182.191051958, rel=1e-12)
    assert row.high == pytest.approx(1745411.8953732166, rel=1e-12)
    assert row.quarter == "Q1 2026"
    assert row.context_date == dt.date(2026, 1, 15)


def test_platform_missing_from_availability_gives_zero(spark):
    listing = ('streaming_lookup_us.json', '{"metadata": {}, "platforms": {"hulu": {}}}')
    (row,) = _predict(spark, [listing])
    assert row.views == 0.0 and row.hours == 0.0 and row.platform_factor == 0.0


def test_prediction_summary_empty_is_zero(spark):
    empty = spark.createDataFrame([], "views double, hours double")
    (row,) = predict.prediction_summary(empty).collect()
    assert (row.predictions, row.total_views, row.total_hours, row.mean_views) == (0, 0.0, 0.0, 0.0)


def test_genre_decay_file_overrides_defaults(spark):
    # made-up parameter document for the test
    body = '{"genres": {"Drama": {"lambda_daily": 0.02}, "drama": {"baseline_B": 0.2}, "true crime": {}}}'
    docs = spark.createDataFrame([("genre_decay.json", body)], DOCS)
    rows = {r.genre: r for r in params.load_genre_decay(spark, docs).collect()}
    assert rows["drama"].source == "file" and rows["drama"].floor == 0.2
    assert rows["drama"].weekly_rate == pytest.approx(7 * 0.015)
    assert rows["true_crime"].weekly_rate == pytest.approx(7 * 0.015)
    assert rows["comedy"].source == "default" and rows["comedy"].weekly_rate == 0.22
    assert len(rows) == 16


def test_availability_loader(spark):
    docs = spark.createDataFrame([
        ("streaming_lookup_us.json", '{"metadata": {}, "platforms": {"Netflix": {}, "hulu": {}}}'),
        ("streaming_lookup_br.json", '{"metadata": {}, "peacock": {}, "hulu": {}}'),
        ("streaming_lookup_de.json", '{"metadata": {}, "platforms": {}}'),
        ("streaming_lookup_fr.json", '{"metadata": {"country": "fr"}, "platf'),
    ], DOCS)
    rows = {r.country: r.platforms for r in params.load_availability(docs).collect()}
    assert rows == {"US": ["Netflix", "hulu"], "BR": ["hulu", "peacock"], "DE": []}
