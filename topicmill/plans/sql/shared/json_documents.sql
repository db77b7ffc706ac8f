-- The requests, with `document` set if the text is strict JSON. DuckDB alone would also accept
-- trailing commas and numbers such as NaN.
SELECT *, regexp_replace(record_value, '"([^"\\]|\\.)*"|true|false|null', '0', 'g') AS skeleton,
       CASE WHEN json_valid(record_value) AND NOT regexp_matches(skeleton, ',\s*[\]}]|[nN]')
            THEN record_value END AS document
FROM send_requests
