-- The swap orders that buy or sell the token given as a parameter. Needs traces whose objects are variants.
WITH orders AS (
    SELECT trace_hash, block_hash, hashable_signature,
           CASE hashable_signature
               WHEN 'swapAlong(uint256,uint256,address[],address,uint256)' THEN struct(
                   try_variant_get(decoded_input, '$.path[0]', 'string') AS token_in,
                   try_element_at(try_variant_get(decoded_input, '$.path', 'array<string>'), -1) AS token_out,
                   try_variant_get(decoded_input, '$.to', 'string') AS recipient,
                   try_variant_get(decoded_input, '$.amountIn', 'double') AS amount_in)
               ELSE struct(
                   try_variant_get(decoded_input, '$.order[0]', 'string') AS token_in,
                   try_variant_get(decoded_input, '$.order[1]', 'string') AS token_out,
                   try_variant_get(decoded_input, '$.order[3]', 'string') AS recipient,
                   try_variant_get(decoded_input, '$.order[4]', 'double') AS amount_in)
           END AS terms
    FROM {traces}
    WHERE hashable_signature IN ('swapAlong(uint256,uint256,address[],address,uint256)',
                                 'swapOnce((address,address,uint24,address,uint256))')
)
SELECT trace_hash, block_hash, hashable_signature, terms.*
FROM orders
WHERE :token IN (terms.token_in, terms.token_out)
