"""Season allocation against a plain-Python version of the same rules, on
the small and the odd tables (nulls, repeats, junk measures)."""

import collections
import json
import math
import re

import pandas as pd
import pytest

from viewcube.operators.seasons import MEASURES
from viewcube.plans import seasons

_PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _nn(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _measure(v):
    if v is None:
        return None
    s = re.sub(r"[,\s]", "", str(v))
    if s == "":
        return 0.0
    return float(s) if _PLAIN.fullmatch(s) else None


def _number(v):
    s = None if v is None else str(v).strip(" \t\n\x0b\f\r")
    return float(s) if s is not None and _PLAIN.fullmatch(s) else None


def _slug(title, strip_punctuation):
    t = title.lower()
    if strip_punctuation:
        t = t.replace(":", "").replace("'", "")
    return t.replace(" ", "_")[:30]


def _allocate(shows, counts, rate, lenient):
    out = []
    for r in shows:
        vals = {m: _measure(r.get(m)) for m in MEASURES}
        own = None if r["max_seasons"] is None else int(r["max_seasons"])
        if not (r["title_type"] == "tv_show" and r["season_number"] in (None, "", "0")):
            sn = _number(r["season_number"])
            kept = [(None if v is None else int(v)) if lenient else (0 if v is None else int(v)) for v in vals.values()]
            out.append((r["title_uid"], r["title_uid"], r["title"], r["title_type"],
                        None if sn is None else int(sn), own, None, *kept))
            continue
        tmdb = _number(r["tmdb_id"])
        tmdb = None if tmdb is None else int(tmdb)
        if own is not None and own > 0:
            n, src = own, "own"
        elif tmdb in counts:
            n, src = counts[tmdb], "lookup"
        else:
            n, src = 1, "default"
        raw = [rate ** i for i in range(n)]
        total = sum(raw)
        base = r["imdb_id"] if r["imdb_id"] not in (None, "") else _slug(r["title"], not lenient)
        for i in range(1, n + 1):
            w = raw[i - 1] / total
            if lenient:
                ms = [None if v is None else int(v * w) for v in vals.values()]
            else:
                ms = [int(v * w) if v is not None and v > 0 else 0 for v in vals.values()]
            out.append((f"{base}_s{i}", r["title_uid"], r["title"], r["title_type"], i, n, src, *ms))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_season_allocation_matches_plain_python(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    shows = [{k: _nn(v) for k, v in r.items()} for r in pd.read_parquet(f"{base}/show_totals.parquet").to_dict("records")]

    lookup = pd.read_parquet(f"{base}/season_lookup.parquet")
    lookup = lookup[lookup.number_of_seasons > 0].sort_values("seq")
    strict_counts = {int(k): int(v) for k, v in zip(lookup.tmdb_id, lookup.number_of_seasons)}
    want = collections.Counter(_allocate(shows, strict_counts, 0.8, False))
    got = collections.Counter(tuple(r) for r in seasons.allocate_show_seasons(spark, base).collect())
    assert got == want

    responses = pd.read_parquet(f"{base}/api_payloads.parquet")
    responses = responses[(responses.endpoint == "seasons") & (responses.status == 200)].sort_values("seq")
    lenient_counts = {}
    for body in responses.body:
        try:
            data = json.loads(body)["data"]
        except (ValueError, KeyError, TypeError):
            continue
        if isinstance(data, dict) and data.get("id") is not None:
            s = data.get("seasons")
            lenient_counts[int(data["id"])] = 1 if s is None or s < 1 else int(s)
    want = collections.Counter(_allocate(shows, lenient_counts, 0.85, True))
    got = collections.Counter(tuple(r) for r in seasons.allocate_show_seasons_lenient(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_season_reports_match_plain_python(spark, data_root, folder):
    import hashlib

    base = f"{data_root}/{folder}"
    shows = [{k: _nn(v) for k, v in r.items()} for r in pd.read_parquet(f"{base}/show_totals.parquet").to_dict("records")]
    lookup = pd.read_parquet(f"{base}/season_lookup.parquet")
    lookup = lookup[lookup.number_of_seasons > 0].sort_values("seq")
    counts = {int(k): int(v) for k, v in zip(lookup.tmdb_id, lookup.number_of_seasons)}
    rows = _allocate(shows, counts, 0.8, False)

    # Season rows created by a split (count_source set) of shows with more than one season.
    created = [r for r in rows if r[6] is not None and r[5] > 1]
    groups = collections.defaultdict(list)
    for r in created:
        groups[r[1]].append(r)
    order = sorted(groups, key=lambda s: (-max(r[7] for r in groups[s]), groups[s][0][2], s))
    want = collections.Counter((rank, s, r[2], r[0], r[4], r[7])
                               for rank, s in enumerate(order[:3], start=1) for r in groups[s])
    got = collections.Counter(tuple(r) for r in seasons.top_multi_season_titles(spark, base).collect())
    assert got == want

    want = collections.Counter(
        (r[0], r[7], hashlib.md5(f"{r[0] or ''}{'' if r[7] is None else r[7]}".encode()).hexdigest()) for r in rows)
    stamped = seasons.lineage_stamp(spark, base)
    got = collections.Counter(tuple(r) for r in stamped.select("title_uid", "total_views", "row_hash").collect())
    assert got == want
    assert stamped.select("origin", "version").distinct().collect() == [("season_split", "v1")]
