-- uses: checked_responses
SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (status = 200 AND object_text IS NULL) AS unreadable,
       (failed + unreadable) / responses AS failure_rate
FROM checked_responses
GROUP BY endpoint, hour_start
