-- Every expected value of every item of the readable responses: its text, conversions and fault.
-- uses: checked_responses, item_fields
WITH items AS (
    SELECT response_id, endpoint, request_id, page_token, fetched_at, is_current,
           unnest(list) AS item, generate_subscripts(list, 1)::INTEGER AS item_no
    FROM (SELECT *, json_extract(document, '$.items[*]') AS list FROM checked_responses)
), texts AS (
    SELECT * EXCLUDE (item), json_extract_string(item, '$.' || field_path) AS text
    FROM items JOIN item_fields USING (endpoint)
), converted AS (
    SELECT *,
           CASE WHEN kind = 'counter' AND text IS NULL AND endpoint = 'videos' THEN 0
                WHEN kind = 'counter' AND regexp_full_match(text, ' *[+-]?[0-9]+ *')
                THEN try_cast(text AS BIGINT) END AS counter,
           CASE WHEN kind = 'time' AND text >= '0001' AND regexp_full_match(text,
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
                THEN try_cast(regexp_extract(text, '^.{19}[.0-9]*') AS TIMESTAMP) END AS clock_time,
           CASE WHEN kind = 'duration' AND regexp_matches(text, '^P(\d+Y)?(\d+M)?(\d+D)?T')
                THEN regexp_extract(text,
                    '^P(?:\d+Y)?(?:\d+M)?(?:(\d+)D)?T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?',
                    ['d', 'h', 'm', 's']) END AS parts
    FROM texts
)
SELECT *,
       try(3600 * ('0' || parts.h)::BIGINT + 60 * ('0' || parts.m)::BIGINT
           + ('0' || parts.s)::BIGINT) AS duration_s,
       try(86400 * ('0' || parts.d)::BIGINT + duration_s) AS with_days_s,
       CASE WHEN text IS NULL AND counter IS NULL THEN 'missing'
            WHEN kind = 'counter' AND counter IS NULL THEN 'bad_counter'
            WHEN kind = 'time' AND clock_time IS NULL THEN 'bad_time' END AS problem
FROM converted
