WITH kept AS (
    SELECT 'blocks' AS model, block_number::BIGINT AS height, arrived_at FROM (SELECT DISTINCT * FROM raw_blocks)
    UNION ALL
    SELECT 'transactions', block_number::BIGINT, arrived_at
    FROM (SELECT DISTINCT * FROM raw_transactions WHERE status = '0x1')
    UNION ALL
    SELECT 'logs', block_number::BIGINT, arrived_at FROM (SELECT DISTINCT * FROM raw_logs)
    UNION ALL
    SELECT 'traces', height, arrived_at FROM traces
), marked AS (
    SELECT *, arrived_at >= TIMESTAMP '2024-02-12' AS is_lacking,
           max(height) FILTER (arrived_at < TIMESTAMP '2024-02-12') OVER (PARTITION BY model) AS mark
    FROM kept
)
SELECT 'main' AS chain, model, max(mark) AS high_water_mark,
       count(*) FILTER (is_lacking AND height > mark) AS pending_rows,
       count(*) FILTER (is_lacking AND (mark IS NULL OR height <= mark)) AS late_rows
FROM (SELECT unnest(['blocks', 'transactions', 'logs', 'traces']) AS model) LEFT JOIN marked USING (model)
GROUP BY model
