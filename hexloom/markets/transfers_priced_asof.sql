WITH prices AS (
    SELECT if(quote_first, token1, token0) AS token, (block_number, log_index, block_hash) AS moment, block_number,
           if(quote_first, abs(amount0) / abs(amount1), abs(amount1) / abs(amount0)) AS price
    FROM swaps JOIN (SELECT *, token0 = '0x557855a9fc792b01be5e56555e8ae71264e2c771' AS quote_first,
                            token1 = '0x557855a9fc792b01be5e56555e8ae71264e2c771' AS quote_second
                     FROM pools) USING (pool)
    WHERE amount0 <> 0 AND amount1 <> 0 AND quote_first <> quote_second
), priced AS (
    SELECT moved.block_hash, moved.log_index, moved.token, amount::VARCHAR::DOUBLE AS amount,
           if(moved.token = '0x557855a9fc792b01be5e56555e8ae71264e2c771', 1, last(price ORDER BY moment)) AS price,
           max(prices.block_number) AS price_block
    FROM transfers AS moved
    LEFT JOIN prices ON prices.token = moved.token AND moment < (moved.block_number, moved.log_index, moved.block_hash)
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (amount), amount * price AS quote_value FROM priced
