WITH early AS (SELECT * FROM traces WHERE arrived_at < TIMESTAMP '2024-02-12'),
stored AS (
    SELECT 1 AS run, * FROM early
    UNION ALL SELECT 2, * FROM early
    UNION ALL SELECT 2, * FROM traces AS later
    WHERE height > (SELECT max(height) FROM early) AND NOT EXISTS (
        FROM early WHERE transaction_hash = later.transaction_hash AND trace_hash = later.trace_hash
                     AND parent_hash IS NOT DISTINCT FROM later.parent_hash AND trace_index = later.trace_index)
),
calls AS (
    SELECT *, count(*) OVER (PARTITION BY run, contract, selector) AS uses
    FROM (SELECT *, to_address AS contract, CASE WHEN length(input) >= 10 THEN left(input, 10) END AS selector
          FROM stored WHERE type IN ('CALL', 'STATICCALL', 'DELEGATECALL') AND to_address IS NOT NULL)
)
SELECT run, contract, count(DISTINCT selector) AS methods, count(*) AS calls, count(error) AS failed_calls,
       sum(hex_number(gas_used)::VARCHAR::DECIMAL(38, 0)) AS gas_used, min(height) AS first_block,
       max(height) AS last_block,
       first(selector ORDER BY uses DESC, selector) FILTER (selector IS NOT NULL) AS top_selector,
       (SELECT min(made.height) FROM stored AS made
        WHERE made.run = calls.run AND made.to_address = calls.contract
          AND made.type IN ('CREATE', 'CREATE2') AND made.error IS NULL) AS created_in
FROM calls
GROUP BY run, contract
