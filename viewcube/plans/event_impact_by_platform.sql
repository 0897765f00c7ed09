WITH betas(event_key, beta) AS (
    -- Share of viewing each known event takes away.
    VALUES ('super_bowl', 0.45::DOUBLE), ('fifa_world_cup_match', 0.52::DOUBLE), ('fifa_world_cup_final', 0.52::DOUBLE),
           ('olympics_opening', 0.38::DOUBLE), ('presidential_election', 0.28::DOUBLE), ('royal_wedding_uk', 0.22::DOUBLE),
           ('academy_awards', 0.18::DOUBLE), ('uefa_champions_final', 0.41::DOUBLE), ('march_madness_final', 0.33::DOUBLE),
           ('new_years_eve', 0.35::DOUBLE), ('christmas_day', 0.29::DOUBLE)
),
modifiers(event_key, ord, needle, m) AS (
    -- Per-event platform modifiers, tried in this order.
    VALUES ('super_bowl', 1, 'sports', -0.20::DOUBLE), ('olympics_opening', 1, 'nbc', -0.15::DOUBLE),
           ('olympics_opening', 2, 'peacock', -0.15::DOUBLE), ('presidential_election', 1, 'news', 0.40::DOUBLE),
           ('academy_awards', 1, 'film', -0.10::DOUBLE), ('march_madness_final', 1, 'sports', -0.18::DOUBLE),
           ('christmas_day', 1, 'family', 0.15::DOUBLE)
),
platforms(platform) AS (
    VALUES ('netflix'), ('hulu'), ('disney_plus'), ('max'), ('peacock'), ('paramount_plus'), ('apple_tv_plus'),
           ('prime_video'), ('nbc_sports')
),
-- The effective beta of every known event for every platform.
scaled AS (
    SELECT p.platform, b.event_key,
           b.beta * (1.0::DOUBLE + coalesce((SELECT md.m FROM modifiers md
                                              WHERE md.event_key = b.event_key
                                                AND contains(replace(lower(p.platform), '_', ''), md.needle)
                                              ORDER BY md.ord LIMIT 1), 0.0::DOUBLE)) AS beta
    FROM betas b, platforms p
),
beta_maps AS (
    SELECT platform, map(list(event_key), list(beta)) AS m FROM scaled GROUP BY platform
)
SELECT c.region, c.context_date, bm.platform,
       (list_reduce(list_prepend(1.0::DOUBLE, list_transform(
            list_filter(list_transform(coalesce(c.active_events, []),
                                       lambda e: bm.m[replace(replace(lower(e), ' ', '_'), '-', '_')]),
                        lambda b: b IS NOT NULL),
            lambda b: 1.0::DOUBLE - b)), lambda acc, x: acc * x)
        * CASE WHEN len(coalesce(c.active_events, [])) >= 2 THEN 0.85::DOUBLE ELSE 1.0::DOUBLE END) AS event_factor
FROM market_context c, beta_maps bm
