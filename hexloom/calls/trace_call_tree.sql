SELECT trace_hash, block_hash, transaction_hash, (len(calls) - 1)::INTEGER AS depth, path, is_rooted, is_reverted,
       descendants
FROM call_paths
JOIN traces USING (trace_hash, block_hash)
JOIN (SELECT trace_hash, block_hash, count(*) - 1 AS descendants
      FROM (SELECT unnest(calls) AS trace_hash, block_hash FROM call_paths) GROUP BY ALL) USING (trace_hash, block_hash)
