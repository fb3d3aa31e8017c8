SELECT transaction_hash, height AS block_number, from_address, to_address, coalesce(status = '0x1', false) AS succeeded,
       coalesce(log_count, 0) AS log_count, coalesce(trace_count, 0) AS trace_count,
       coalesce(failed_calls, 0) AS failed_calls, coalesce(addresses_called, 0) AS addresses_called,
       coalesce(events, []) AS events
FROM latest_transactions
LEFT JOIN (SELECT transaction_hash, block_hash, count(*) AS log_count FROM standing_logs GROUP BY ALL)
    USING (transaction_hash, block_hash)
LEFT JOIN (SELECT transaction_hash, block_hash, list_sort(list_distinct(list(signature))) AS events
           FROM named_logs GROUP BY ALL)
    USING (transaction_hash, block_hash)
LEFT JOIN (SELECT transaction_hash, block_hash, count(*) AS trace_count, count(error) AS failed_calls,
                  count(DISTINCT to_address) AS addresses_called FROM traces GROUP BY ALL)
    USING (transaction_hash, block_hash)
WHERE chain = 'main'
