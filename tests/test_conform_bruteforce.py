"""Chart conforming against a plain-Python version of its rules, on the
small and the odd tables (numbers with commas, junk, ten date shapes,
country slugs, platform spellings)."""

import collections
import datetime as dt
import math
import re

import pandas as pd
import pytest

from viewcube.functions.text import COUNTRY_SLUGS, PLATFORM_ALIASES
from viewcube.plans import charts

_WS = " \t\n\x0b\f\r"
_PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
_MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
           "november", "december"]
COLUMNS = ["title_id", "points", "chart_rank", "imdb_id", "tmdb_id", "title", "premiere_date", "overview",
           "runtime_minutes", "budget", "revenue", "production_country", "max_seasons", "collection_date",
           "country", "platform", "content_type", "source", "seq"]


def _strip(v):
    return None if v is None else v.strip(_WS)


def _num(v):
    s = _strip(v)
    return float(s) if s is not None and _PLAIN.fullmatch(s) else None


def _int(x):
    return None if x is None or abs(x) >= 2 ** 31 else int(x)


def _imdb(v):
    s = _strip(v)
    if not s:
        return None
    return "tt" + s.zfill(7) if s.isascii() and s.isdigit() else s


def _date(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def _premiere(v):
    s = _strip(v)
    if s is None:
        return None
    for pattern, order in [(r"(\d{4})-(\d{1,2})-(\d{1,2})", (1, 2, 3)), (r"(\d{4})/(\d{1,2})/(\d{1,2})", (1, 2, 3)),
                           (r"(\d{1,2})-(\d{1,2})-(\d{4})", (3, 2, 1)), (r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 2, 1))]:
        m = re.fullmatch(pattern, s)
        if m and _date(*(m.group(i) for i in order)):
            return _date(*(m.group(i) for i in order))
    m = re.fullmatch(r"([A-Za-z]+)\s+(\d{1,2}),\s+(\d{4})", s)
    if m and m.group(1).lower() in _MONTHS and _date(m.group(3), _MONTHS.index(m.group(1).lower()) + 1, m.group(2)):
        return _date(m.group(3), _MONTHS.index(m.group(1).lower()) + 1, m.group(2))
    if re.fullmatch(r"\d{4}", s):
        return _date(s, 1, 1)
    m = re.search(r"(19|20)\d{2}", s)
    return _date(m.group(0), 1, 1) if m else None


def _country(v):
    s = _strip(v)
    if not s:
        return None
    by_slug = {slug: code.upper() for code, slug in COUNTRY_SLUGS.items()}
    return by_slug.get(s.lower(), s.upper())


def _platform(name, slug):
    v = name if name not in (None, "") else (slug if slug not in (None, "") else None)
    if v is None:
        return None
    key = v.lower().replace("+", "_plus").replace(" ", "_").replace("-", "_")
    return PLATFORM_ALIASES.get(key, key)


def _collection_date(v):
    s = _strip(v)
    return dt.date.fromisoformat(s) if s and re.fullmatch(r"\d{4}-\d{2}-\d{2}", s) and _date(*s.split("-")) else None


def _expected(path):
    out = []
    for r in pd.read_parquet(path).to_dict("records"):
        r = {k: None if isinstance(v, float) and math.isnan(v) else v for k, v in r.items()}
        tmdb = _num(r["tmdb_ref"])
        out.append((r["provider_title_id"], _num(r["points"]), _int(_num(r["rank"])), _imdb(r["imdb_ref"]),
                    None if tmdb is None else int(tmdb), r["title"], _premiere(r["premiere"]), r["description"],
                    _int(_num(r["length"])), _num(r["budget"]), _num(r["box_office"]), r["countries"],
                    _int(_num(r["seasons"])), _collection_date(r["collection_date"]), _country(r["country_code"]),
                    _platform(r["platform_name"], r["platform_slug"]),
                    None if r["content_type"] == "" else r["content_type"], r["source"], int(r["seq"])))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conform_matches_plain_python(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = collections.Counter(tuple(r) for r in charts.conform_chart_feed(spark, base).select(*COLUMNS).collect())
    want = collections.Counter(_expected(f"{base}/chart_feed.parquet"))
    assert sum(got.values()) == sum(want.values())
    assert got == want


def _same(a, b):
    """Both missing, or both present and equal up to summation order."""
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-6)


def _rows(base):
    return [dict(zip(COLUMNS, r)) for r in _expected(f"{base}/chart_feed.parquet")]


def _score(r):
    return (10.0 if r["imdb_id"] is not None else 0.0) + (5.0 if r["tmdb_id"] is not None else 0.0) \
        + (r["points"] or 0.0) / 1000.0


def _best(rows):
    groups = {}
    for r in rows:
        k = (r["title_id"], r["collection_date"], r["country"], r["platform"])
        cur = groups.get(k)
        if cur is None or (_score(r), -r["seq"]) > (_score(cur), -cur["seq"]):
            groups[k] = r
    return list(groups.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chart_jobs_match_plain_python(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = _rows(base)

    cols = ["title_id", "collection_date", "country", "platform", "points", "chart_rank", "imdb_id", "tmdb_id",
            "title", "content_type", "source", "seq"]
    best = _best(rows)
    want = collections.Counter(tuple(r[c] for c in cols) + (_score(r),) for r in best)
    got = collections.Counter(tuple(r) for r in charts.dedup_chart_observations(spark, base).collect())
    assert got == want

    first = {}
    for r in rows:
        k = (r["title_id"], r["platform"], r["country"], r["content_type"])
        if k not in first or r["seq"] < first[k]["seq"]:
            first[k] = r
    fcols = ["title_id", "platform", "country", "content_type", "collection_date", "points", "chart_rank", "seq"]
    want = collections.Counter(tuple(r[c] for c in fcols) for r in first.values())
    got = collections.Counter(tuple(r) for r in charts.first_seen_chart_rows(spark, base).collect())
    assert got == want

    dates = [r["collection_date"] for r in rows if r["collection_date"] is not None]
    miss = [sum(r[c] is None for r in rows) for c in ["title_id", "points", "chart_rank"]]
    distinct = [len({r[c] for r in rows if r[c] is not None}) for c in ["title_id", "country", "platform"]]
    want = (len(rows), *miss, not any(miss), *distinct, sum(r["imdb_id"] is not None for r in rows),
            sum(r["tmdb_id"] is not None for r in rows), min(dates, default=None), max(dates, default=None))
    assert tuple(charts.validate_chart_table(spark, base).collect()[0]) == want

    distinct = [len({r[c] for r in rows if r[c] is not None}) for c in ["title_id", "platform", "country"]]
    want = (len(rows), *distinct, sum(r["content_type"] == "movie" for r in rows),
            sum(r["content_type"] == "tv_show" for r in rows), min(dates, default=None), max(dates, default=None))
    assert tuple(charts.chart_collection_summary(spark, base).collect()[0]) == want

    pivot_countries = ["US", "GB", "DE", "FR", "BR", "IN", "JP", "KR", "MX", "CA"]
    cells = {}
    for r in best:
        if r["title_id"] is None or r["title"] is None or r["collection_date"] is None:
            continue
        d = r["collection_date"]
        key = (r["title_id"], r["title"], f"q{(d.month - 1) // 3 + 1}_{d.year}")
        cell = cells.setdefault(key, {})
        if r["country"] in pivot_countries:
            cell[r["country"]] = cell.get(r["country"], 0.0) + (r["points"] or 0.0)
    want = {k: tuple(v.get(c) for c in pivot_countries) for k, v in cells.items()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in charts.chart_points_by_country(spark, base).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert all(_same(a, b) for a, b in zip(got[k], v)), k

    start, end = dt.date(2025, 10, 1), dt.date(2025, 12, 31)
    gcountries, gplatforms = ["US", "GB", "DE", "JP", "BR"], ["netflix", "hulu", "disney_plus", "max", "prime_video"]
    seen = {(r["collection_date"], r["country"], r["platform"], r["content_type"]) for r in rows}
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    want = {(d, c, p, t) for d in days for c in gcountries for p in gplatforms for t in ["movie", "tv_show"]} - seen
    got = {tuple(r) for r in charts.daily_coverage_gaps(spark, base).collect()}
    assert got == want

    monday = start - dt.timedelta(days=start.weekday())
    weeks = [monday + dt.timedelta(days=7 * i) for i in range(((end - monday).days // 7) + 1)]
    present = {(r["country"], r["platform"], r["collection_date"]) for r in rows if r["collection_date"] is not None}
    want = {(w, c, p) for w in weeks for c in gcountries for p in gplatforms
            if not any((c, p, w + dt.timedelta(days=i)) in present for i in range(7))}
    got = {tuple(r) for r in charts.weekly_coverage_gaps(spark, base).collect()}
    assert got == want
