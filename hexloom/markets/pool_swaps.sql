SELECT block_hash, log_index, block_number, block_time, transaction_hash, pool, token0, token1, amount0, amount1
FROM swaps LEFT JOIN pools USING (pool) LEFT JOIN main_blocks USING (block_hash)
