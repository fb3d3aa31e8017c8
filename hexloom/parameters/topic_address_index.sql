SELECT '0x' || right(topic[place + 1], 40) AS mentioned, topic[1] AS event_id, place::INTEGER AS topic_position,
       count(*) AS logs, count(DISTINCT address) AS contracts,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM (SELECT *, unnest(range(1, len(topic))) AS place FROM standing_logs)
WHERE substr(topic[place + 1], 3, 24) = repeat('0', 24) AND substr(topic[place + 1], 27, 8) <> repeat('0', 8)
GROUP BY ALL
