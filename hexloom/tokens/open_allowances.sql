SELECT address AS token, first_party AS owner, second_party AS spender, amount::VARCHAR AS amount,
       data = '0x' || repeat('f', 64) AS is_unlimited, block_number,
       count(*) OVER (PARTITION BY address, first_party, second_party) AS approvals
FROM one_word_logs
WHERE signature = 'Approval(address,address,uint256)'
QUALIFY data <> '0x' || repeat('0', 64) AND row_number() OVER (
    PARTITION BY address, first_party, second_party ORDER BY block_number DESC, log_index DESC, block_hash DESC) = 1
