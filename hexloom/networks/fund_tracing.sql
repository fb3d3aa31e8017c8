WITH RECURSIVE trails AS (
    SELECT to_address AS address, 1 AS hops, height, place FROM payments
    WHERE from_address = '0x3836e72907ea2bf93da2910836381cf481cb3a4f'
    UNION
    SELECT to_address, hops + 1, payments.height, payments.place
    FROM trails JOIN payments ON from_address = address
    WHERE hops < 6 AND (payments.height, payments.place) > (trails.height, trails.place)
)
SELECT address, min(hops) AS hops, min(height) AS first_block
FROM trails
WHERE address <> '0x3836e72907ea2bf93da2910836381cf481cb3a4f'
GROUP BY address
