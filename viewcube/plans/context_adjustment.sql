WITH betas(event_key, beta) AS (
    -- Share of viewing each known event takes away.
    VALUES ('super_bowl', 0.45::DOUBLE), ('fifa_world_cup_match', 0.52::DOUBLE), ('fifa_world_cup_final', 0.52::DOUBLE),
           ('olympics_opening', 0.38::DOUBLE), ('presidential_election', 0.28::DOUBLE), ('royal_wedding_uk', 0.22::DOUBLE),
           ('academy_awards', 0.18::DOUBLE), ('uefa_champions_final', 0.41::DOUBLE), ('march_madness_final', 0.33::DOUBLE),
           ('new_years_eve', 0.35::DOUBLE), ('christmas_day', 0.29::DOUBLE)
),
beta_map AS (
    SELECT map(list(event_key), list(beta)) AS m FROM betas
),
known AS (
    -- Multiply in list order, as a running product over the event list.
    SELECT c.region, c.context_date,
           list_reduce(list_prepend(1.0::DOUBLE, list_transform(
               list_filter(list_transform(c.active_events,
                                          lambda e: bm.m[replace(replace(lower(e), ' ', '_'), '-', '_')]),
                           lambda b: b IS NOT NULL),
               lambda b: 1.0::DOUBLE - b)), lambda acc, x: acc * x) AS product
    FROM market_context c, beta_map bm
    WHERE c.active_events IS NOT NULL
),
f AS (
    SELECT m.region, m.context_date,
           1 + 0.00023 * coalesce(m.heating_degree_days, 0) - 0.00018 * coalesce(m.cooling_degree_days, 0)
             + 0.35 * coalesce(m.precipitation_ratio, 0) - 0.04 * (coalesce(m.avg_daylight_hours, 12) - 12) AS weather,
           coalesce(k.product, 1.0)
             * CASE WHEN len(coalesce(m.active_events, [])) >= 2 THEN 0.85 ELSE 1.0 END AS events,
           1 + 0.34 * coalesce(m.epidemic_severity, 0) * coalesce(m.quarantine_stringency, 0)
             + CASE WHEN coalesce(m.flu_severity, 0) > 0 THEN 0.12 * ln(1 + m.flu_severity) ELSE 0 END AS health,
           1 - 0.0015 * coalesce(m.cci_change, 0) + 0.008 * coalesce(m.unemployment_change, 0)
             - 0.0045 * coalesce(m.inflation_rate, 0) AS economic
    FROM market_context m
    LEFT JOIN known k ON k.region = m.region AND k.context_date = m.context_date
)
SELECT region, context_date, weather::DOUBLE AS weather, events::DOUBLE AS events, health::DOUBLE AS health,
       economic::DOUBLE AS economic, (weather * events * health * economic)::DOUBLE AS adjustment
FROM f
