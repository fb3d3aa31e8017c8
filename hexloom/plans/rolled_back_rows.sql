WITH stored AS (
    SELECT 'blocks' AS model, block_hash FROM raw_blocks
    UNION ALL
    SELECT 'transactions', block_hash FROM (SELECT DISTINCT * FROM raw_transactions WHERE status = '0x1')
    LEFT JOIN fragments ON catalogue = 'method' AND fragment_id = left(input, 10)
    UNION ALL
    SELECT 'logs', block_hash FROM (SELECT DISTINCT * FROM raw_logs)
    LEFT JOIN fragments ON catalogue = 'event' AND fragment_id = substr(topics, 3, 66)
    UNION ALL
    SELECT 'traces', block_hash FROM traces
    LEFT JOIN fragments ON catalogue = 'method' AND fragment_id = left(input, 10)
), contests AS (
    SELECT block_hash, height AS block_number,
           first_value(block_hash) OVER (PARTITION BY height ORDER BY arrived_at DESC, block_hash DESC) AS replaced_by
    FROM blocks WHERE chain = 'main'
)
SELECT model, block_hash, block_number, replaced_by, count(*) AS deleted_rows
FROM stored JOIN contests USING (block_hash)
WHERE block_hash <> replaced_by
GROUP BY ALL
