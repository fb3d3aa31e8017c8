-- Every log that no stored row retracts, once however many fragments describe it.
-- test: not_null(address)
SELECT block_hash, log_index, max(block_number) AS block_number, max(address) AS address
FROM {logs}
GROUP BY block_hash, log_index
HAVING NOT bool_or(removed)
