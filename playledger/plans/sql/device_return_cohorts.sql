-- uses: described_sessions
WITH cohorts AS (
    SELECT uadev, min(first_day) AS cohort_day, count(*) OVER (PARTITION BY min(first_day)) AS cohort_size
    FROM described_sessions
    WHERE uadev IS NOT NULL
    GROUP BY uadev
)
SELECT cohort_day, (first_day - cohort_day)::INTEGER AS days_since, count(DISTINCT uadev) AS devices,
       cohort_size, devices / cohort_size AS return_rate
FROM described_sessions JOIN cohorts USING (uadev)
GROUP BY cohort_day, days_since, cohort_size
