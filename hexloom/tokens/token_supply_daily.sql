WITH changes AS (
    SELECT token, block_time::DATE AS changed_on,
           CASE WHEN sender = '0x' || repeat('0', 40) THEN amount ELSE 0::BIGNUM END AS minted,
           CASE WHEN receiver = '0x' || repeat('0', 40) THEN amount ELSE 0::BIGNUM END AS burned
    FROM transfers JOIN main_blocks USING (block_hash)
    WHERE '0x' || repeat('0', 40) IN (sender, receiver)
), days AS (
    SELECT token, unnest(generate_series(first_day, (SELECT max(block_time) FROM main_blocks),
                                         INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT token, min(changed_on) AS first_day FROM changes GROUP BY token)
)
SELECT token, day,
       coalesce(sum(minted) FILTER (changed_on = day)::VARCHAR, '0') AS minted,
       coalesce(sum(burned) FILTER (changed_on = day)::VARCHAR, '0') AS burned,
       sum(minted - burned)::VARCHAR AS supply
FROM days JOIN changes USING (token)
WHERE changed_on <= day
GROUP BY token, day
