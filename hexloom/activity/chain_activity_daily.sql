WITH dated AS (
    SELECT chain, block_time::DATE AS day, from_address, status,
           coalesce(TRY_CAST(mined.gas_used AS BIGINT), 0) AS used,
           coalesce(hex_number(effective_gas_price)::DOUBLE, hex_number(gas_price)::DOUBLE, 0) AS price,
           coalesce(hex_number(l1_fee)::DOUBLE, 0) AS posting,
           min(block_time::DATE) OVER (PARTITION BY chain, from_address) AS first_day
    FROM latest_transactions AS mined JOIN blocks USING (chain, block_hash)
)
SELECT chain, day, count(*) AS transactions, count(*) FILTER (status = '0x0') AS failed,
       count(DISTINCT from_address) AS senders, count(DISTINCT from_address) FILTER (day = first_day) AS new_senders,
       sum(used)::BIGINT AS gas_used, sum(used * price + posting) AS fees
FROM dated
GROUP BY ALL
