SELECT block_hash, log_index, block_number, block_time, transaction_hash, token, sender, receiver,
       amount::VARCHAR AS amount
FROM transfers LEFT JOIN main_blocks USING (block_hash)
