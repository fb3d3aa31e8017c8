-- Every call that created a contract and did not itself fail, once per block that holds it.
-- store: incremental(traces)
-- store: cluster_by(contract)
-- test: not_null(contract)
SELECT DISTINCT block_hash, trace_hash, bigint(block_number) AS block_number, to_address AS contract
FROM {traces}
WHERE type IN ('CREATE', 'CREATE2') AND to_address IS NOT NULL AND error IS NULL
