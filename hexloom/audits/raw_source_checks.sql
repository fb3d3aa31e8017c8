WITH distinct_rows AS (
    SELECT 'blocks' AS entity, chain, block_hash, parent_hash AS needs, arrived_at, '0x' AS payload, copies
    FROM (SELECT *, count(*) AS copies FROM delivered_blocks GROUP BY ALL)
    UNION ALL
    SELECT 'transactions', chain, block_hash, block_hash, arrived_at, input, copies
    FROM (SELECT *, count(*) AS copies FROM delivered_transactions GROUP BY ALL)
    UNION ALL
    SELECT 'logs', coalesce(chain, 'main'), block_hash, block_hash, arrived_at, data, copies
    FROM (SELECT *, count(*) AS copies FROM (FROM raw_logs UNION ALL BY NAME FROM other_logs) GROUP BY ALL)
    UNION ALL
    SELECT 'traces', coalesce(chain, 'main'), block_hash, block_hash, arrived_at, input, copies
    FROM (SELECT *, count(*) AS copies FROM (FROM raw_traces UNION ALL BY NAME FROM other_traces) GROUP BY ALL)
), sources AS (
    SELECT chain, unnest(['blocks', 'transactions', 'logs', 'traces']) AS entity
    FROM (SELECT unnest(['main', 'side', 'rollup', 'testnet']) AS chain)
)
SELECT sources.chain, sources.entity,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows,
       count(copies) FILTER (needed.block_hash IS NULL) AS without_block,
       count(copies) FILTER (item.arrived_at > own.block_time + INTERVAL 3600 SECONDS) AS late_rows,
       count(copies) FILTER (payload IS NULL OR NOT regexp_full_match(payload, '0x([0-9a-fA-F]{2})*')) AS bad_payloads
FROM sources
LEFT JOIN distinct_rows AS item USING (chain, entity)
LEFT JOIN blocks AS needed ON needed.chain = item.chain AND needed.block_hash = item.needs
LEFT JOIN blocks AS own ON own.chain = item.chain AND own.block_hash = item.block_hash
GROUP BY ALL
