-- Every successful transaction that has a receiver, once per block that holds it.
-- test: unique(transaction_hash, block_hash)
SELECT DISTINCT transaction_hash, block_hash, block_number, from_address, to_address
FROM {transactions}
WHERE to_address IS NOT NULL
