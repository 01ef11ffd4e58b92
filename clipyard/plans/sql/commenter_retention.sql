WITH activity AS (
    SELECT author, published_at,
           date_trunc('month', min(published_at) OVER (PARTITION BY author))::DATE AS cohort_month
    FROM video_comments
    WHERE author <> '' AND published_at IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT author) AS cohort_size FROM activity GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, published_at::DATE)::INTEGER AS months_later,
       count(DISTINCT author) AS active_authors, cohort_size,
       active_authors / cohort_size AS retention_rate
FROM activity JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
