SELECT pool, date_trunc('hour', block_time) AS hour,
       first(price ORDER BY block_number, log_index, block_hash) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY block_number, log_index, block_hash) AS close,
       sum(abs(amount0)) AS volume0, sum(abs(amount1)) AS volume1, count(*) AS swaps
FROM (SELECT *, abs(amount1) / abs(amount0) AS price FROM swaps WHERE amount0 <> 0 AND amount1 <> 0)
JOIN main_blocks USING (block_hash)
GROUP BY ALL
