"""The affinity-adjusted platform split against a plain-Python version of
its rules, fed with the territory rows of the DuckDB reference SQL."""

import collections
import json
import math

import duckdb
import pandas as pd
import pytest

from viewcube.plans import cube
from viewcube.plans.oracles import oracle_queries


def _genre_key(g):
    return None if g is None else g.lower().replace(" ", "_").replace("-", "_")


def _platform_key(p):
    return p.lower().replace(" ", "_").replace("+", "_plus")


def _split_table(base):
    docs = pd.read_parquet(f"{base}/param_docs.parquet")
    doc = json.loads(docs[docs.doc_name == "platform_weights.json"].body.iloc[0])
    shares = collections.defaultdict(dict)
    for country, c in doc.get("platform_market_share_by_country", {}).items():
        if country.startswith("_"):
            continue
        for p, v in (c.get("platforms") or {}).items():
            share = (v.get("normalized_percent") or 0.0) / 100 if isinstance(v, dict) else v / 100
            key = _platform_key(p)
            shares[country.upper()][key] = max(shares[country.upper()].get(key, -math.inf), share)
    pairs, defaults = {}, {}
    for genre, inner in doc.get("genre_platform_affinity", {}).items():
        for k, v in inner.items():
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                continue
            if k == "_default":
                defaults[_genre_key(genre)] = max(defaults.get(_genre_key(genre), -math.inf), float(v))
            elif not k.startswith("_"):
                pk = (_genre_key(genre), _platform_key(k))
                pairs[pk] = max(pairs.get(pk, -math.inf), float(v))
    return shares, pairs, defaults


def _percentages(shares, pairs, defaults, country, genre):
    rows = shares.get(country) or shares.get("ROW") or {}
    adjusted = {p: s * pairs.get((genre, p), defaults.get(genre, 1.0)) for p, s in rows.items()}
    total = sum(adjusted.values())
    return {p: 100 * a / total for p, a in adjusted.items()} if total > 0 else {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_platform_split_matches_plain_python(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in ["title_master", "seed_views"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    country_rows = con.execute(f"SELECT * FROM ({oracle_queries()['country_views']}) WHERE year = 2025").fetchall()
    titles = pd.read_parquet(f"{base}/title_master.parquet")
    genres = {}
    for uid, g in zip(titles.title_uid, titles.primary_genre):
        k = _genre_key(None if g is None or (isinstance(g, float) and math.isnan(g)) else g)
        genres[uid] = k if uid not in genres else (min(genres[uid], k) if genres[uid] and k else genres[uid] or k)
    shares, pairs, defaults = _split_table(base)

    want = {}
    for uid, year, period, country, views in country_rows:
        for p, pct in _percentages(shares, pairs, defaults, country, genres.get(uid)).items():
            want[(uid, year, period, country, p)] = (pct, None if views is None else int(views * (pct / 100)))
    got = {tuple(r[:5]): (r[5], r[6]) for r in cube.platform_views(spark, base).collect()}
    assert got.keys() == want.keys()
    off_by_one = 0
    for k, (pct, views) in want.items():
        assert got[k][0] == pytest.approx(pct, rel=1e-12)
        if views is None:
            assert got[k][1] is None
            continue
        # Percentages summed in another order may differ in the last bit,
        # which can move a truncated count across an integer.
        assert abs(got[k][1] - views) <= 1
        off_by_one += got[k][1] != views
    assert off_by_one <= max(1, len(want) // 1000)


def test_platform_reconciliation_follows_its_rules(spark, small):
    country_rows = cube.country_views(spark, small).filter("year = 2025").collect()
    platform_rows = cube.platform_views(spark, small).collect()
    totals = collections.defaultdict(int)
    for r in country_rows:
        totals[(r["year"], r["period"], r["country"])] += r["views"] or 0
    split = collections.defaultdict(int)
    for r in platform_rows:
        split[(r["year"], r["period"], r["country"])] += r["views"] or 0
    got = {tuple(r[:3]): tuple(r[3:]) for r in cube.reconcile_platforms(spark, small).collect()}
    assert got.keys() == totals.keys()
    for k, c in totals.items():
        if k not in split:
            assert got[k] == (c, None, None, "skipped")
            continue
        p = split[k]
        diff = 100 * abs(c - p) / c if c > 0 else 0.0
        assert got[k][:2] == (c, p)
        assert got[k][2] == pytest.approx(diff, rel=1e-12, abs=1e-12)
        assert got[k][3] == ("pass" if diff < 5 else "fail")


def test_a_territory_row_looks_up_its_platforms_once(spark, small, capsys):
    cube.platform_cube_all_years(spark, small).explain()
    assert "Generate inline(_parts" in capsys.readouterr().out
