WITH RECURSIVE descents AS (
    SELECT chain, block_hash, height, arrived_at, block_hash AS tip_hash, 0::BIGINT AS steps FROM blocks
    UNION ALL
    SELECT descents.chain, descents.block_hash, descents.height, descents.arrived_at, child.block_hash, steps + 1
    FROM descents JOIN blocks AS child ON child.chain = descents.chain AND child.parent_hash = descents.tip_hash
), longest AS (
    FROM descents QUALIFY row_number() OVER (PARTITION BY chain, block_hash ORDER BY steps DESC, tip_hash) = 1
)
SELECT chain, block_hash, height AS block_number, steps AS confirmations, tip_hash,
       row_number() OVER (PARTITION BY chain, height ORDER BY steps DESC, arrived_at DESC,
                          block_hash DESC) = 1 AS is_winner
FROM longest
