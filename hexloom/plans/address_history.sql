SELECT found_by, transaction_hash, block_hash, block_number::BIGINT::DOUBLE AS block_number, from_address, to_address,
       hex_number(value)::VARCHAR::DOUBLE AS value,
       (SELECT coalesce(list(DISTINCT hashable_signature ORDER BY hashable_signature), []) FROM method_fragments
        WHERE method_id = left(input, 10) AND abi IS NOT NULL AND hashable_signature IS NOT NULL) AS signatures
FROM (
    SELECT 'from_address' AS found_by, * FROM raw_transactions
    WHERE from_address = '0x3836e72907ea2bf93da2910836381cf481cb3a4f'
    UNION
    SELECT 'to_address', * FROM raw_transactions WHERE to_address = '0xdf00cf3f6c1dd9bf78f63acd135ccba3934a26dc'
)
WHERE status = '0x1'
