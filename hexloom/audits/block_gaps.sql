SELECT chain, lag(height) OVER upwards + 1 AS first_missing, height - 1 AS last_missing,
       height - lag(height) OVER upwards - 1 AS missing_count, earliest - lag(latest) OVER upwards AS gap_seconds
FROM (SELECT chain, height, min("timestamp"::BIGINT) AS earliest, max("timestamp"::BIGINT) AS latest
      FROM blocks GROUP BY ALL)
WINDOW upwards AS (PARTITION BY chain ORDER BY height)
QUALIFY missing_count > 0
