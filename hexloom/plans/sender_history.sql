SELECT transaction_hash, block_hash, block_number::BIGINT::DOUBLE AS block_number,
       nonce::BIGINT::DECIMAL(38, 0) AS nonce, to_address, hex_number(value)::VARCHAR::DOUBLE AS value,
       (SELECT coalesce(list(DISTINCT hashable_signature ORDER BY hashable_signature), []) FROM method_fragments
        WHERE method_id = left(input, 10) AND abi IS NOT NULL AND hashable_signature IS NOT NULL) AS signatures
FROM (SELECT DISTINCT * FROM raw_transactions)
WHERE status = '0x1' AND from_address = '0x3836e72907ea2bf93da2910836381cf481cb3a4f'
