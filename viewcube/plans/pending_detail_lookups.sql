WITH items AS (
    SELECT unnest(json_extract(body, '$.data[*].data')) AS d
    FROM api_payloads
    WHERE endpoint = 'titles' AND status = 200 AND json_valid(body)
),
known AS (
    SELECT json_extract_string(d, '$.id') AS title_id
    FROM items
    WHERE d IS NOT NULL AND json_type(d) = 'OBJECT'
)
SELECT DISTINCT provider_title_id AS title_id
FROM chart_feed
WHERE provider_title_id IS NOT NULL
  AND provider_title_id NOT IN (SELECT title_id FROM known WHERE title_id IS NOT NULL)
