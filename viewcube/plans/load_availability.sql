SELECT upper(regexp_extract(doc_name, '^streaming_lookup_(.+)\.json$', 1)) AS country,
       list_sort(CASE WHEN list_contains(json_keys(body), 'platforms')
                      THEN json_keys(json_extract(body, '$.platforms'))
                      ELSE list_filter(json_keys(body), lambda k: k <> 'metadata') END) AS platforms
FROM param_docs
WHERE regexp_matches(doc_name, '^streaming_lookup_(.+)\.json$')
  AND json_valid(body) AND json_type(body) = 'OBJECT'
