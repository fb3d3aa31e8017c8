WITH uses AS (
    SELECT 'method' AS catalogue, left(input, 10) AS fragment_id, count(*) AS used FROM traces GROUP BY ALL
    UNION ALL
    SELECT 'event', substr(topics, 3, 66), count(*) FROM (SELECT DISTINCT * FROM raw_logs) GROUP BY ALL
)
SELECT catalogue, fragment_id, count(DISTINCT abi) AS abi_count,
       list_sort(list_distinct(list(hashable_signature))) AS signatures,
       CASE WHEN count(DISTINCT [entry.type FOR entry IN inputs]) > 1 THEN 'types'
            WHEN count(DISTINCT [entry.indexed FOR entry IN inputs]) > 1 THEN 'indexed'
            WHEN count(DISTINCT [entry.name FOR entry IN inputs]) > 1 THEN 'names'
            ELSE 'cosmetic' END AS conflict,
       coalesce(max(used), 0) AS affected_rows
FROM readable_fragments LEFT JOIN uses USING (catalogue, fragment_id)
GROUP BY catalogue, fragment_id
HAVING abi_count > 1
