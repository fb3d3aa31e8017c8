-- How often each address is called, and by how many senders, and how many logs it emits.
-- test: unique(address)
-- test: not_null(address)
-- test: holds(callers <= call_count AND call_count + event_count > 0)
WITH uses AS (
    SELECT to_address AS address, from_address, true AS is_call, block_number FROM {calls}
    UNION ALL
    SELECT address, NULL, false, block_number FROM {emitted}
)
SELECT address, count_if(is_call) AS call_count, count(DISTINCT from_address) AS callers,
       count_if(NOT is_call) AS event_count, bigint(max(block_number)) AS last_block
FROM uses
GROUP BY address
