WITH deposits AS (
    SELECT *,
           row_number() OVER (PARTITION BY sender, receiver, amount, main_block ORDER BY log_index, block_hash) AS nth
    FROM (SELECT first_party AS sender, second_party AS receiver, amount::VARCHAR AS amount, block_number AS main_block,
                 transaction_hash AS deposit_hash, log_index, block_hash
          FROM one_word_logs WHERE signature = 'DepositSent(address,address,uint256)')
), credits AS (
    SELECT *,
           row_number() OVER (PARTITION BY sender, receiver, amount, main_block ORDER BY height, place,
                              credit_hash) AS nth
    FROM (SELECT from_address AS sender, to_address AS receiver, hex_number(mint)::VARCHAR AS amount,
                 TRY_CAST(l1_block_number AS BIGINT) AS main_block, transaction_hash AS credit_hash, height,
                 transaction_index::BIGINT AS place
          FROM latest_transactions WHERE chain = 'testnet' AND status = '0x1' AND length(mint) > 2)
)
SELECT CASE WHEN credit_hash IS NULL THEN 'pending'
            WHEN deposit_hash IS NULL THEN 'unbacked' ELSE 'matched' END AS state,
       sender, receiver, amount, main_block, deposit_hash, credit_hash
FROM deposits FULL JOIN credits USING (sender, receiver, amount, main_block, nth)
