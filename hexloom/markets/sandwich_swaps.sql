WITH trades AS (
    SELECT DISTINCT block_hash, pool, log_index, from_address AS trader, sign(amount0) AS direction
    FROM swaps JOIN raw_transactions USING (transaction_hash, block_hash)
    WHERE amount0 <> 0
)
SELECT block_hash, middle.log_index, pool, middle.trader AS victim, front.trader AS attacker,
       front.log_index AS front_index, back.log_index AS back_index
FROM trades AS middle JOIN trades AS front USING (block_hash, pool) JOIN trades AS back USING (block_hash, pool)
WHERE front.trader = back.trader AND front.trader <> middle.trader
  AND front.direction = middle.direction AND front.log_index < middle.log_index
  AND back.direction <> middle.direction AND back.log_index > middle.log_index
QUALIFY row_number() OVER (PARTITION BY block_hash, middle.log_index ORDER BY front_index DESC, back_index) = 1
