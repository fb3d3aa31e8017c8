WITH RECURSIVE neighbours AS (
    SELECT from_address AS address, to_address AS other FROM payments
    UNION SELECT to_address, from_address FROM payments
), wallets AS (
    SELECT address FROM neighbours GROUP BY address HAVING count(*) <= 50
), reached AS (
    SELECT address AS origin, address FROM wallets
    UNION
    SELECT origin, other FROM reached JOIN neighbours USING (address) WHERE other > origin AND other IN (FROM wallets)
)
SELECT address, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY address
