-- How much each address has been called, its most called method, and the block of its first known creation.
-- store: cluster_by(contract)
-- test: unique(contract)
WITH totals AS (
    SELECT contract, count(selector) AS methods, sum(calls) AS calls, sum(failed_calls) AS failed_calls,
           sum(gas_used) AS gas_used, min(first_block) AS first_block, max(last_block) AS last_block,
           min_by(selector, struct(-calls, selector)) FILTER (WHERE selector IS NOT NULL) AS top_selector
    FROM {method_totals}
    GROUP BY contract
)
SELECT *
FROM totals
LEFT JOIN (SELECT contract, min(block_number) AS created_in FROM {creations} GROUP BY contract) USING (contract)
