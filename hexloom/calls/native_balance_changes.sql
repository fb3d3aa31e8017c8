WITH moves AS (
    SELECT from_address, to_address, hex_number(value) AS amount
    FROM latest_traces JOIN call_paths USING (trace_hash, block_hash)
    WHERE type IN ('CALL', 'CREATE', 'CREATE2', 'SELFDESTRUCT') AND to_address IS NOT NULL AND NOT is_reverted
      AND regexp_matches(value, '[1-9a-fA-F]')
)
SELECT address, sum(received)::VARCHAR AS received, sum(sent)::VARCHAR AS sent, sum(received - sent)::VARCHAR AS net
FROM (SELECT to_address AS address, amount AS received, 0::BIGNUM AS sent FROM moves
      UNION ALL SELECT from_address, 0::BIGNUM, amount FROM moves)
GROUP BY address
