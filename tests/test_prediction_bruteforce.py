"""The flagship prediction against a plain-Python version of the model:
context row, adjustment, genre decay to the context date, availability,
affinity and platform factor, on the small and the odd tables."""

import datetime as dt
import json
import math

import pandas as pd
import pytest

from viewcube.functions.factors import EVENT_BETAS, PLATFORM_ORIGINAL_BOOST, PLATFORM_SUBSCRIBERS_M
from viewcube.plans import prediction
from viewcube.sources.params import DEFAULT_BASELINE, DEFAULT_GENRE_DECAY, DEFAULT_LAMBDA_DAILY

AS_OF = dt.date(2026, 1, 15)


def _nn(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _genre_key(g):
    return None if g is None else g.lower().replace(" ", "_").replace("-", "_")


def _platform_key(p):
    return None if p is None else p.lower().replace(" ", "_").replace("+", "_plus")


def _docs(base):
    docs = pd.read_parquet(f"{base}/param_docs.parquet")
    return dict(zip(docs.doc_name, docs.body))


def _decay_table(docs):
    table = {g: (r, f) for g, r, f in DEFAULT_GENRE_DECAY}
    genres = json.loads(docs["genre_decay.json"]).get("genres", {})
    for key, v in genres.items():
        lam = v.get("lambda_daily")
        table[_genre_key(key)] = (7.0 * (DEFAULT_LAMBDA_DAILY if lam is None else lam),
                                  DEFAULT_BASELINE if v.get("baseline_B") is None else v["baseline_B"])
    return table


def _affinity(docs):
    pairs = {}
    for genre, inner in json.loads(docs["platform_weights.json"]).get("genre_platform_affinity", {}).items():
        for key, v in inner.items():
            if key.startswith("_") or isinstance(v, bool) or not isinstance(v, (int, float)):
                continue
            k = (_genre_key(genre), _platform_key(key))
            pairs[k] = max(pairs.get(k, -math.inf), float(v))
    return pairs


def _availability(docs, region):
    body = docs.get(f"streaming_lookup_{region.lower()}.json")
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    keys = doc["platforms"].keys() if "platforms" in doc else [k for k in doc if k != "metadata"]
    return {k.lower() for k in keys}


def _adjustment(c):
    def g(k, default=0.0):
        return default if c[k] is None else c[k]

    weather = 1 + 0.00023 * g("heating_degree_days") - 0.00018 * g("cooling_degree_days") \
        + 0.35 * g("precipitation_ratio") - 0.04 * (g("avg_daylight_hours", 12.0) - 12)
    events_list = [] if c["active_events"] is None else list(c["active_events"])
    events = 1.0
    for e in events_list:
        beta = EVENT_BETAS.get(_genre_key(e)) if e is not None else None
        if beta is not None:
            events *= 1 - beta
    if len(events_list) >= 2:
        events *= 0.85
    health = 1 + 0.34 * g("epidemic_severity") * g("quarantine_stringency")
    if g("flu_severity") > 0:
        health += 0.12 * math.log1p(c["flu_severity"])
    economic = 1 - 0.0015 * g("cci_change") + 0.008 * g("unemployment_change") - 0.0045 * g("inflation_rate")
    return weather * events * health * economic


def _expected(base, region="US"):
    docs = _docs(base)
    decay, affinity, avail = _decay_table(docs), _affinity(docs), _availability(docs, region)
    ctx = pd.read_parquet(f"{base}/market_context.parquet")
    ctx = ctx[(ctx.region == region) & (ctx.context_date <= AS_OF)].sort_values("context_date").iloc[-1]
    c = {k: (list(v) if k == "active_events" and v is not None else _nn(v)) for k, v in ctx.items()}
    adjustment = _adjustment(c)
    risk = c["geopolitical_risk_index"] or 0.0
    geo = max(0.58, 1 - 0.42 * min(1.0, risk / 60))
    experience = 1 + 0.25 * ((0.35 if c["four_k_share"] is None else c["four_k_share"]) - 0.35)
    seeds = pd.read_parquet(f"{base}/seed_views.parquet")
    seeds = {u: b for u, b in zip(seeds.title_uid, seeds.base_views) if _nn(b) is not None and b > 0}
    out = []
    for t in pd.read_parquet(f"{base}/title_master.parquet").to_dict("records"):
        t = {k: _nn(v) for k, v in t.items()}
        if t["title_uid"] not in seeds:
            continue
        genre = _genre_key(t["primary_genre"])
        p = _platform_key(t["platform"])
        if p is None or p not in PLATFORM_SUBSCRIBERS_M:
            factor = 1.0
        elif avail is not None and p not in avail:
            factor = 0.0
        else:
            factor = (PLATFORM_SUBSCRIBERS_M[p] / 100) ** 0.73 * (1.45 if t["is_exclusive"] else 1.0) \
                * (PLATFORM_ORIGINAL_BOOST[p] if t["is_original"] else 1.0) * affinity.get((genre, p), 1.0)
        rate, floor = decay.get(genre, decay["default"])
        if t["premiere_date"] is None:
            dec = 1.0
        else:
            weeks = (c["context_date"] - t["premiere_date"]).days / 7.0
            dec = floor + (1 - floor) * math.exp(-rate * weeks)
        views = seeds[t["title_uid"]] * geo * experience * factor * adjustment * dec
        runtime = t["runtime_minutes"] if t["runtime_minutes"] not in (None, 0) else 90.0
        d = c["context_date"]
        out.append((t["title_uid"], region, d, views, views * runtime / 60, 0.95 * views, 1.05 * views, factor,
                    adjustment * dec, f"Q{(d.month - 1) // 3 + 1} {d.year}"))
    return out


def _key(r):
    return (r[0], round(r[3], 3), round(r[4], 3))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_prediction_matches_plain_python(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    want = sorted(_expected(base), key=_key)
    got = sorted((tuple(r) for r in prediction.predict_title_views(spark, base).collect()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[9] == w[9]
        assert g[3:9] == pytest.approx(w[3:9], rel=1e-9, abs=1e-9)
