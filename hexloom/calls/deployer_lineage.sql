WITH RECURSIVE creations AS (
    SELECT to_address AS contract, from_address AS creator, height AS created_block
    FROM traces JOIN call_paths USING (trace_hash, block_hash)
    WHERE type IN ('CREATE', 'CREATE2') AND to_address IS NOT NULL AND NOT is_reverted
    QUALIFY row_number() OVER (PARTITION BY to_address ORDER BY height DESC, block_hash DESC, trace_hash DESC) = 1
), lineages AS (
    SELECT contract, creator AS deployer, 1 AS generation FROM creations
    WHERE creator NOT IN (SELECT contract FROM creations)
    UNION ALL
    SELECT creations.contract, deployer, generation + 1 FROM lineages JOIN creations ON creator = lineages.contract
)
SELECT * FROM creations
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY deployer) AS family_size FROM lineages) USING (contract)
