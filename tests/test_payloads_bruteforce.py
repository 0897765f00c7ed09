"""Stored API responses flattened by Spark against Python's json module,
on the small and the odd tables (error statuses, truncated bodies, ids as
numbers or text, repeated items)."""

import collections
import datetime as dt
import json
import re

import pandas as pd
import pytest

from viewcube.plans import charts

_PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
TARGETS = {"US", "CA", "GB", "DE", "FR", "ES", "IT", "NL", "SE", "CN", "IN", "JP", "KR", "SG", "BR", "MX", "AU",
           "HK", "IE", "RU", "TR"}


def _text(v):
    """A JSON scalar as the text Spark reads into a string field."""
    if v is None:
        return None
    if isinstance(v, bool):
        return str(v).lower()
    if isinstance(v, float):
        return repr(v)
    return str(v)


def _int(v):
    s = _text(v)
    s = None if s is None else s.strip(" \t\n\x0b\f\r")
    return int(float(s)) if s is not None and _PLAIN.fullmatch(s) else None


def _date(v):
    s = _text(v)
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s.strip()):
        return None
    try:
        return dt.date.fromisoformat(s.strip())
    except ValueError:
        return None


def _kind(v):
    return "movie" if _int(v) == 1 else "tv_show"


def _items(payloads, endpoint):
    for r in payloads.itertuples():
        if r.endpoint != endpoint or r.status != 200:
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        for pos, el in enumerate(doc.get("data") or [] if isinstance(doc, dict) else []):
            d = el.get("data") if isinstance(el, dict) else None
            if isinstance(d, dict):
                yield r, pos, d


def _movie_id(d):
    return _text(((d.get("movie") or {}).get("data") or {}).get("id"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_jobs_match_python_json(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    payloads = pd.read_parquet(f"{base}/api_payloads.parquet")

    want = collections.Counter(
        (r.seq, _movie_id(d), ((d.get("movie") or {}).get("data") or {}).get("title"), _int(d.get("ranking")),
         _int(d.get("value")), _int(d.get("rankingLast")), _int(d.get("valueLast")), _int(d.get("daysTotal")),
         _kind(d.get("type")), _date((d.get("date") or {}).get("from")), _date((d.get("date") or {}).get("to")),
         r.req_platform, None if r.req_country is None else r.req_country.upper(), r.req_date)
        for r, _, d in _items(payloads, "top10s"))
    got = collections.Counter(tuple(x) for x in charts.api_daily_charts(spark, base).collect())
    assert got == want

    want = collections.Counter(
        (r.seq, _movie_id(d), _int(d.get("ranking")), _int(d.get("value")), _int(d.get("valueTotal")),
         _int(d.get("days")), _int(d.get("countries")), _kind(d.get("type")),
         "kids" if _int(d.get("audience")) == 2 else "general", _int((d.get("date") or {}).get("type")),
         _date((d.get("date") or {}).get("from")), _date((d.get("date") or {}).get("to")),
         r.req_platform, None if r.req_country is None else r.req_country.upper())
        for r, _, d in _items(payloads, "rankings"))
    got = collections.Counter(tuple(x) for x in charts.api_rankings(spark, base).collect())
    assert got == want

    latest = {}
    for r, pos, d in _items(payloads, "companies"):
        name = d.get("name")
        if _int(d.get("type")) not in (1, 2, 3) or (name is not None and "netflix" in name.lower()):
            continue
        key = _text(d.get("id"))
        if key not in latest or (r.seq, pos) > latest[key][0]:
            latest[key] = ((r.seq, pos), (key, name, _int(d.get("type"))))
    want = {v for _, v in latest.values()}
    got = {tuple(x) for x in charts.api_platform_directory(spark, base).collect()}
    assert got == want

    want = {(_text(d.get("id")), _text(d.get("code")).upper()) for _, _, d in _items(payloads, "countries")
            if d.get("code") not in (None, "") and _text(d.get("code")).upper() in TARGETS}
    got = {tuple(x) for x in charts.api_country_directory(spark, base).collect()}
    assert got == want

    want = []
    for r in payloads[payloads.endpoint == "seasons"].itertuples():
        tmdb, seasons = None, None
        if r.status == 200:
            try:
                data = json.loads(r.body).get("data")
            except (ValueError, AttributeError):
                data = None
            if isinstance(data, dict):
                tmdb = _int(data.get("id"))
                n = _int(data.get("seasons"))
                seasons = 1 if n is None or n < 1 else n
        elif r.status == 404:
            seasons = 1
        want.append((r.seq, r.status, tmdb, seasons))
    got = [tuple(x) for x in charts.api_season_counts(spark, base).collect()]
    assert sorted(got) == sorted(want)
