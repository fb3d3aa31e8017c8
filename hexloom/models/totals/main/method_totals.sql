-- Running totals of the calls of each method of each address. Calls without a whole selector count under null.
-- store: incremental(traces)
-- store: key(contract, selector)
-- store: mark(last_block)
-- store: sum(calls, failed_calls, gas_used)
-- store: min(first_block)
-- test: holds(failed_calls <= calls AND first_block <= last_block)
WITH calls AS (
    SELECT DISTINCT block_hash, trace_hash, bigint(block_number) AS height, to_address AS contract,
           IF(length(input) >= 10, call_selector(input), NULL) AS selector, error IS NOT NULL AS failed, gas_used
    FROM {traces}
    WHERE type IN ('CALL', 'STATICCALL', 'DELEGATECALL') AND to_address IS NOT NULL
)
SELECT contract, selector, count(*) AS calls, count_if(failed) AS failed_calls,
       sum(CAST(gas_used AS DECIMAL(28, 0))) AS gas_used, min(height) AS first_block, max(height) AS last_block
FROM calls
GROUP BY contract, selector
