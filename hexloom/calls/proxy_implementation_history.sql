WITH forwards AS (
    SELECT call.from_address AS proxy, call.to_address AS implementation, call.height, count(*) AS calls
    FROM traces AS call
    JOIN traces AS parent ON parent.trace_hash = call.parent_hash AND parent.block_hash = call.block_hash
    WHERE call.type = 'DELEGATECALL' AND call.to_address <> call.from_address AND call.input = parent.input
    GROUP BY ALL
), runs AS (
    SELECT proxy, implementation, min(height) AS from_block, sum(calls)::BIGINT AS calls
    FROM (SELECT *, row_number() OVER (PARTITION BY proxy ORDER BY height, implementation)
                    - row_number() OVER (PARTITION BY proxy, implementation ORDER BY height) AS run FROM forwards)
    GROUP BY proxy, implementation, run
)
SELECT proxy, row_number() OVER history::INTEGER AS version, implementation, from_block,
       lead(from_block) OVER history AS until_block, calls
FROM runs
WINDOW history AS (PARTITION BY proxy ORDER BY from_block, implementation)
