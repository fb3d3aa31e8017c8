WITH headers AS (
    SELECT block_hash, height, miner, hex_number(base_fee_per_gas) AS base_fee
    FROM blocks WHERE chain = 'main' AND length(base_fee_per_gas) > 2
), paid AS (
    SELECT block_hash, gas_used::BIGINT AS gas,
           greatest((hex_number(effective_gas_price) - base_fee)::VARCHAR::DOUBLE, 0) AS tip
    FROM (SELECT DISTINCT * FROM raw_transactions WHERE length(gas_used) > 2 AND length(effective_gas_price) > 2)
    JOIN headers USING (block_hash)
)
SELECT block_hash, height AS block_number, miner, count(gas) AS transactions,
       coalesce(sum(base_fee::DOUBLE * gas), 0) AS burned, coalesce(sum(tip * gas), 0) AS tips,
       median(tip) AS median_tip
FROM headers LEFT JOIN paid USING (block_hash)
GROUP BY ALL
