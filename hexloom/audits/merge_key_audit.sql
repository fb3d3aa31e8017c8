WITH stored AS (
    SELECT 'blocks' AS model, [block_hash] AS merge_key, block_hash, NULL AS catalogue, NULL AS fragment_id
    FROM raw_blocks
    UNION ALL
    SELECT 'transactions', [transaction_hash], block_hash, 'method', left(input, 10)
    FROM (SELECT DISTINCT * FROM raw_transactions WHERE status = '0x1')
    UNION ALL
    SELECT 'logs', [transaction_hash, log_index], block_hash, 'event', substr(topics, 3, 66)
    FROM (SELECT DISTINCT * FROM raw_logs)
    UNION ALL
    SELECT 'traces', [transaction_hash, trace_hash, parent_hash, trace_index], block_hash, 'method', left(input, 10)
    FROM traces
), merge_keys AS (
    SELECT model, merge_key, count(*) AS size, count(DISTINCT block_hash) AS blocks,
           count(DISTINCT hashable_signature) FILTER (abi IS NOT NULL) AS signatures
    FROM stored LEFT JOIN fragments USING (catalogue, fragment_id)
    GROUP BY ALL
)
SELECT model, coalesce(sum(size), 0)::BIGINT AS row_count, count(size) AS key_count,
       count(*) FILTER (size > 1) AS repeated_keys, count(*) FILTER (blocks > 1) AS forked_keys,
       count(*) FILTER (signatures > 1) AS ambiguous_keys,
       count(*) FILTER (list_count(merge_key) < len(merge_key)) AS null_keys, coalesce(max(size), 0) AS max_rows_per_key
FROM (SELECT unnest(['blocks', 'transactions', 'logs', 'traces']) AS model) LEFT JOIN merge_keys USING (model)
GROUP BY model
