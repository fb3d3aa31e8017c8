WITH weekly AS (
    SELECT date_trunc('week', block_time)::DATE AS week, to_address AS contract,
           sum(greatest(coalesce(TRY_CAST(gas_used AS BIGINT), 0) - coalesce(passed_on, 0), 0))::BIGINT AS own_gas,
           count(*) AS calls
    FROM latest_traces
    JOIN main_blocks USING (block_hash)
    LEFT JOIN (SELECT parent_hash AS trace_hash, sum(TRY_CAST(gas_used AS BIGINT)) AS passed_on
               FROM latest_traces GROUP BY 1)
        USING (trace_hash)
    WHERE to_address IS NOT NULL
    GROUP BY ALL
)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY own_gas DESC, contract)::INTEGER AS rank, contract, own_gas,
       calls,
       own_gas / nullif(sum(own_gas) OVER (PARTITION BY week), 0) AS share
FROM weekly
QUALIFY rank <= 20
