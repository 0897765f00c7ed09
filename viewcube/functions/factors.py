"""Multiplicative factors of the closed-form viewership model.

Each factor is a Column expression over context or title columns, so a
prediction is one projection that Spark compiles into generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewcube.functions.text import literal_map

# Event interference: the share of viewing an event takes away (beta).
EVENT_BETAS = {
    "super_bowl": 0.45,
    "fifa_world_cup_match": 0.52,
    "fifa_world_cup_final": 0.52,
    "olympics_opening": 0.38,
    "presidential_election": 0.28,
    "royal_wedding_uk": 0.22,
    "academy_awards": 0.18,
    "uefa_champions_final": 0.41,
    "march_madness_final": 0.33,
    "new_years_eve": 0.35,
    "christmas_day": 0.29,
}

# Per-event platform modifiers, tried in this order: beta is scaled by
# (1 + modifier) for the first key found in the platform name.
EVENT_PLATFORM_MODIFIERS = {
    "super_bowl": [("sports", -0.20)],
    "olympics_opening": [("nbc", -0.15), ("peacock", -0.15)],
    "presidential_election": [("news", 0.40)],
    "academy_awards": [("film", -0.10)],
    "march_madness_final": [("sports", -0.18)],
    "christmas_day": [("family", 0.15)],
}

EVENT_OVERLAP_ATTENUATION = 0.85

# Weather, health and economic coefficients of the context adjustment.
WEATHER_COEFFICIENTS = {"hdd": 0.00023, "cdd": -0.00018, "precip": 0.35, "daylight": -0.04}
HEALTH_COEFFICIENTS = {"covid": 0.34, "flu": 0.12}
ECONOMIC_COEFFICIENTS = {"cci": -0.0015, "unemployment": 0.008, "inflation": -0.0045}

# Platform parameters: subscribers in millions and the boost for originals.
PLATFORM_SUBSCRIBERS_M = {
    "netflix": 83.2,
    "hulu": 51.1,
    "disney_plus": 46.5,
    "max": 52.7,
    "peacock": 33.0,
    "paramount_plus": 27.9,
    "apple_tv_plus": 25.0,
    "prime_video": 200.0,
}
PLATFORM_ORIGINAL_BOOST = {
    "netflix": 1.40,
    "hulu": 1.65,
    "disney_plus": 1.55,
    "max": 1.35,
    "peacock": 1.30,
    "paramount_plus": 1.28,
    "apple_tv_plus": 1.50,
    "prime_video": 1.25,
}
REACH_EXPONENT = 0.73
EXCLUSIVE_PREMIUM = 1.45


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _or(c, default: float) -> Column:
    return F.coalesce(_col(c), F.lit(float(default)))


def temporal_decay(weeks, rate, floor) -> Column:
    """floor + (1 - floor) * exp(-rate * weeks)."""
    floor = _col(floor)
    return floor + (F.lit(1.0) - floor) * F.exp(-_col(rate) * _col(weeks))


def half_life_weeks(rate) -> Column:
    rate = _col(rate)
    return F.when(rate > 0, F.lit(math.log(2)) / rate)


def completion_quality(cr90, session_ratio) -> Column:
    """1 + 0.6(cr90 - 0.50) + 0.4(ratio - 0.45), clipped to [0.25, 4]."""
    r = F.lit(1.0) + F.lit(0.6) * (_col(cr90) - F.lit(0.50)) + F.lit(0.4) * (_col(session_ratio) - F.lit(0.45))
    return F.greatest(F.lit(0.25), F.least(F.lit(4.0), r))


def geopolitical_factor(index) -> Column:
    """max(0.58, 1 - 0.42 * min(1, index / 60)); a null index counts as 0."""
    idx = _or(index, 0.0)
    return F.greatest(F.lit(0.58), F.lit(1.0) - F.lit(0.42) * F.least(F.lit(1.0), idx / F.lit(60.0)))


def experience_factor(four_k, bitrate=None, buffer=None) -> Column:
    """1 + 0.25(four_k - 0.35), plus a bitrate and buffering term when both
    are given. A null 4K share counts as 0.35."""
    q = F.lit(1.0) + F.lit(0.25) * (_or(four_k, 0.35) - F.lit(0.35))
    if bitrate is not None and buffer is not None:
        b, r = _col(bitrate), _col(buffer)
        extra = F.lit(0.10) * (b / F.lit(15.0) - F.lit(0.5)) - F.lit(0.15) * (r - F.lit(0.01))
        q = F.when(b.isNotNull() & r.isNotNull(), q + extra).otherwise(q)
    return q


def platform_reach(subscribers_m) -> Column:
    return F.pow(_col(subscribers_m) / F.lit(100.0), F.lit(REACH_EXPONENT))


def exclusivity_premium(exclusive, primary_region=None, n_platforms=None) -> Column:
    """1.45 on one platform, 1.28 in the primary region, else 1.12 when
    exclusive; 1 otherwise. Without the optional inputs an exclusive title
    counts as being on one platform."""
    ex = F.coalesce(_col(exclusive), F.lit(False))
    if n_platforms is None:
        return F.when(ex, F.lit(EXCLUSIVE_PREMIUM)).otherwise(F.lit(1.0))
    primary = F.coalesce(_col(primary_region), F.lit(False)) if primary_region is not None else F.lit(False)
    return (
        F.when(~ex, F.lit(1.0))
        .when(_col(n_platforms) == 1, F.lit(EXCLUSIVE_PREMIUM))
        .when(primary, F.lit(1.28))
        .otherwise(F.lit(1.12))
    )


def weather_factor(hdd, cdd, precip, daylight, coefficients: dict | None = None) -> Column:
    c = {**WEATHER_COEFFICIENTS, **(coefficients or {})}
    w = F.lit(1.0)
    w = w + F.lit(c["hdd"]) * _or(hdd, 0.0)
    w = w + F.lit(c["cdd"]) * _or(cdd, 0.0)
    w = w + F.lit(c["precip"]) * _or(precip, 0.0)
    w = w + F.lit(c["daylight"]) * (_or(daylight, 12.0) - F.lit(12.0))
    return w


def health_factor(severity, stringency, flu, coefficients: dict | None = None) -> Column:
    c = {**HEALTH_COEFFICIENTS, **(coefficients or {})}
    flu = _or(flu, 0.0)
    w = F.lit(1.0) + F.lit(c["covid"]) * _or(severity, 0.0) * _or(stringency, 0.0)
    return F.when(flu > 0, w + F.lit(c["flu"]) * F.log1p(flu)).otherwise(w)


def economic_factor(cci, unemployment, inflation, coefficients: dict | None = None) -> Column:
    c = {**ECONOMIC_COEFFICIENTS, **(coefficients or {})}
    w = F.lit(1.0)
    w = w + F.lit(c["cci"]) * _or(cci, 0.0)
    w = w + F.lit(c["unemployment"]) * _or(unemployment, 0.0)
    w = w + F.lit(c["inflation"]) * _or(inflation, 0.0)
    return w


def _modifier_map() -> Column:
    entries = []
    for event, mods in EVENT_PLATFORM_MODIFIERS.items():
        arr = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(float(m)).alias("m")) for k, m in mods])
        entries += [F.lit(event), arr]
    return F.create_map(*entries)


def event_factor(events, platform=None) -> Column:
    """Product of (1 - beta) over the known events of the list, repeats
    counted, times 0.85 once when the list holds two or more entries (unknown
    ones included). With a platform, each beta is scaled by (1 + m) for the
    first of the event's modifier keys found in the platform name lower-cased
    with '_' removed. Null or empty lists give 1."""
    ev = F.coalesce(_col(events), F.array().cast("array<string>"))
    betas = literal_map(EVENT_BETAS)
    if platform is not None:
        pkey = F.replace(F.lower(_col(platform)), F.lit("_"), F.lit(""))
        mods = _modifier_map()

    def step(acc, e):
        key = F.translate(F.lower(e), " -", "__")
        beta = F.try_element_at(betas, key)
        if platform is not None:
            hits = F.filter(F.coalesce(F.try_element_at(mods, key), F.array().cast("array<struct<key:string,m:double>>")),
                            lambda x: F.coalesce(F.instr(pkey, x["key"]) > 0, F.lit(False)))
            m = F.coalesce(F.try_element_at(hits, F.lit(1))["m"], F.lit(0.0))
            beta = beta * (F.lit(1.0) + m)
        return F.when(beta.isNull(), acc).otherwise(acc * (F.lit(1.0) - beta))

    w = F.aggregate(ev, F.lit(1.0), step)
    return F.when(F.size(ev) >= 2, w * F.lit(EVENT_OVERLAP_ATTENUATION)).otherwise(w)


def hours_to_views(hours, runtime_min) -> Column:
    """hours / (runtime / 60); 0 when runtime is null or not positive."""
    rt = _col(runtime_min)
    return F.when(rt.isNull() | (rt <= 0), F.lit(0.0)).otherwise(_col(hours) / (rt / F.lit(60.0)))


def minutes_to_views(minutes, duration, default_minutes: float = 34.0) -> Column:
    """minutes / duration, with ``default_minutes`` for a duration that is
    null or not positive."""
    d = _col(duration)
    d = F.when(d.isNull() | (d <= 0), F.lit(float(default_minutes))).otherwise(d)
    return _col(minutes) / d
