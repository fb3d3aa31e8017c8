WITH weeks AS (
    SELECT DISTINCT from_address, date_trunc('week', block_time)::DATE AS week
    FROM latest_transactions JOIN main_blocks USING (block_hash)
    WHERE chain = 'main' AND status = '0x1'
), cohorts AS (
    SELECT from_address, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY from_address
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS active, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (from_address)
GROUP BY cohort_week, weeks_later, cohort_size
