WITH contents AS (
    SELECT DISTINCT block_hash, transaction_hash, transaction_index::BIGINT AS place,
           TRY_CAST(gas_used AS BIGINT) AS gas,
           EXISTS (FROM raw_traces WHERE parent_hash IS NULL AND transaction_hash = mined.transaction_hash
                                     AND block_hash = mined.block_hash) AS is_traced
    FROM raw_transactions AS mined
)
SELECT *, coalesce(header_gas = transaction_gas AND missing_indexes = 0 AND untraced = 0, false) AS is_complete
FROM (
    SELECT block_hash, height AS block_number, count(transaction_hash) AS transaction_count,
           TRY_CAST(gas_used AS BIGINT) AS header_gas, coalesce(sum(gas), 0)::BIGINT AS transaction_gas,
           coalesce(max(place) + 1 - count(DISTINCT place), 0) AS missing_indexes,
           count(*) FILTER (NOT is_traced) AS untraced
    FROM blocks LEFT JOIN contents USING (block_hash)
    WHERE chain = 'main'
    GROUP BY ALL
)
