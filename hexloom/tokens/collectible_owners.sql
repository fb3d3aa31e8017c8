SELECT collection, token_id, last(receiver ORDER BY block_number, log_index, block_hash) AS owner,
       max(block_number) AS last_block, owner = '0x' || repeat('0', 40) AS is_burned, count(*) AS transfers,
       count(DISTINCT receiver) FILTER (receiver <> '0x' || repeat('0', 40)) AS owners_ever
FROM (SELECT *, address AS collection, hex_number(topic[4])::VARCHAR AS token_id,
             '0x' || right(topic[3], 40) AS receiver
      FROM named_logs WHERE signature = 'Transfer(address,address,uint256)' AND len(topic) = 4)
GROUP BY collection, token_id
