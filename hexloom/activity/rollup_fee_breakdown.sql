SELECT chain, CASE WHEN length(input) >= 10 THEN left(input, 10) ELSE '' END AS selector, count(*) AS transactions,
       sum(execution) AS execution_fees, sum(posting) AS l1_fees,
       sum(posting) / nullif(sum(execution + posting), 0) AS l1_share,
       count(*) FILTER (abs(posting - expected) > 0.01 * expected) AS mismatches
FROM (
    SELECT chain, input, hex_number(gas_used)::DOUBLE * hex_number(gas_price)::DOUBLE AS execution,
           hex_number(l1_fee)::DOUBLE AS posting,
           hex_number(l1_gas_used)::DOUBLE * hex_number(l1_gas_price)::DOUBLE
               * TRY_CAST(l1_fee_scalar AS DOUBLE) AS expected
    FROM latest_transactions
    WHERE chain IN ('rollup', 'testnet') AND length(gas_used) > 2 AND length(gas_price) > 2 AND length(l1_fee) > 2
)
GROUP BY ALL
