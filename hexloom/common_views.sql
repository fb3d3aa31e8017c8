-- Views that the SQL definitions share.
WITH RECURSIVE
delivered_blocks AS (
    SELECT 'main' AS chain, * FROM raw_blocks UNION ALL BY NAME SELECT * FROM other_blocks
),
delivered_transactions AS (
    SELECT 'main' AS chain, * FROM raw_transactions
    UNION ALL BY NAME SELECT 'side' AS chain, * FROM side_transactions
    UNION ALL BY NAME SELECT 'rollup' AS chain, * FROM rollup_transactions
    UNION ALL BY NAME SELECT 'testnet' AS chain, * FROM testnet_transactions
),
typed_blocks AS (
    SELECT chain, hex_number(difficulty)::VARCHAR::DOUBLE AS difficulty, extra_data,
           hex_number(gas_limit)::VARCHAR::DOUBLE AS gas_limit, hex_number(gas_used)::VARCHAR::DOUBLE AS gas_used,
           block_hash, block_number::BIGINT::DOUBLE AS block_number, logs_bloom, miner, mix_hash,
           hex_number(nonce)::VARCHAR::DOUBLE AS nonce, parent_hash, receipts_root, sha3_uncles,
           hex_number(size)::VARCHAR::DOUBLE AS size, state_root,
           make_timestamp("timestamp"::BIGINT * 1000000) AS "timestamp",
           hex_number(total_difficulty)::VARCHAR::DOUBLE AS total_difficulty, transactions_root, uncles,
           CASE WHEN chain <> 'rollup' THEN hex_number(base_fee_per_gas)::VARCHAR::DOUBLE END AS base_fee_per_gas,
           arrived_at
    FROM delivered_blocks
),
typed_main_blocks AS (SELECT * EXCLUDE (chain) FROM typed_blocks WHERE chain = 'main'),
blocks AS (
    SELECT DISTINCT *, block_number::BIGINT AS height, make_timestamp("timestamp"::BIGINT * 1000000) AS block_time
    FROM delivered_blocks
),
main_blocks AS (SELECT block_hash, block_time FROM blocks WHERE chain = 'main'),
latest_transactions AS (
    SELECT *, block_number::BIGINT AS height FROM delivered_transactions
    QUALIFY row_number() OVER (
        PARTITION BY chain, transaction_hash ORDER BY height DESC, arrived_at DESC, block_hash DESC) = 1
),
payments AS (
    SELECT from_address, to_address, height, transaction_index::BIGINT AS place FROM latest_transactions
    WHERE chain = 'main' AND status = '0x1' AND input = '0x' AND to_address <> from_address
      AND regexp_matches(value, '[1-9a-fA-F]')
),
traces AS (SELECT DISTINCT *, block_number::BIGINT AS height FROM raw_traces),
latest_traces AS (
    SELECT * FROM traces
    QUALIFY row_number() OVER (PARTITION BY trace_hash ORDER BY height DESC, arrived_at DESC, block_hash DESC) = 1
),
call_paths AS (
    SELECT trace_hash, block_hash, [trace_hash] AS calls, trace_index::BIGINT::VARCHAR AS path,
           parent_hash IS NULL AS is_rooted, error IS NOT NULL AS is_reverted
    FROM traces AS top
    WHERE NOT EXISTS (FROM traces WHERE trace_hash = top.parent_hash AND block_hash = top.block_hash)
    UNION ALL
    SELECT below.trace_hash, below.block_hash, list_append(calls, below.trace_hash),
           path || '.' || trace_index::BIGINT, is_rooted, is_reverted OR error IS NOT NULL
    FROM call_paths AS above
    JOIN traces AS below ON below.parent_hash = above.trace_hash AND below.block_hash = above.block_hash
),
standing_logs AS (
    SELECT DISTINCT block_hash, log_index::BIGINT AS log_index, block_number::BIGINT AS block_number,
           transaction_hash, address, data, regexp_extract_all(topics, '0x[0-9a-f]+') AS topic
    FROM raw_logs AS log
    WHERE NOT EXISTS (FROM raw_logs WHERE removed AND block_hash = log.block_hash AND log_index = log.log_index)
),
named_logs AS (
    SELECT standing_logs.*, signature FROM standing_logs
    JOIN (SELECT DISTINCT event_id, hashable_signature AS signature FROM event_fragments) ON event_id = topic[1]
),
one_word_logs AS (
    SELECT *, '0x' || right(topic[2], 40) AS first_party, '0x' || right(topic[3], 40) AS second_party,
           hex_number(data) AS amount
    FROM named_logs WHERE len(topic) = 3 AND length(data) = 66
),
transfers AS (
    SELECT block_hash, log_index, block_number, transaction_hash, address AS token, first_party AS sender,
           second_party AS receiver, amount
    FROM one_word_logs WHERE signature = 'Transfer(address,address,uint256)'
),
balances AS (
    SELECT token, holder, sum(change) AS balance, count(DISTINCT (block_hash, log_index)) AS transfers,
           max(block_number) AS last_block
    FROM (SELECT *, receiver AS holder, amount AS change FROM transfers
          UNION ALL SELECT *, sender, -amount FROM transfers)
    WHERE holder <> '0x' || repeat('0', 40)
    GROUP BY ALL
),
swaps AS (
    SELECT block_hash, log_index, block_number, transaction_hash, address AS pool,
           (hex_number(word0) - if(word0 >= '0x8', pow(2, 256), 0)::BIGNUM)::VARCHAR::DOUBLE AS amount0,
           (hex_number(word1) - if(word1 >= '0x8', pow(2, 256), 0)::BIGNUM)::VARCHAR::DOUBLE AS amount1
    FROM (SELECT *, left(data, 66) AS word0, '0x' || right(data, 64) AS word1 FROM named_logs
          WHERE signature = 'Swap(address,address,int256,int256)' AND len(topic) = 3 AND length(data) = 130)
),
pools AS (
    SELECT '0x' || right(data, 40) AS pool, first_party AS token0, second_party AS token1
    FROM one_word_logs WHERE signature = 'PoolCreated(address,address,address)'
    QUALIFY row_number() OVER (PARTITION BY pool ORDER BY block_number, log_index, block_hash) = 1
),
fragments AS (
    SELECT DISTINCT 'method' AS catalogue, method_id AS fragment_id, hashable_signature, abi FROM method_fragments
    UNION ALL SELECT DISTINCT 'event', event_id, hashable_signature, abi FROM event_fragments
),
readable_fragments AS (
    SELECT * FROM (
        SELECT *, from_json(
            CASE WHEN json_valid(abi) THEN abi END,
            '{"inputs": [{"name": "VARCHAR", "type": "VARCHAR", "indexed": "BOOLEAN"}]}').inputs AS inputs
        FROM fragments)
    WHERE len([entry FOR entry IN inputs IF entry.name IS NULL OR entry.type IS NULL]) = 0
)
