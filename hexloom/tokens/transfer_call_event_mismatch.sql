WITH calls AS (
    SELECT transaction_hash, block_hash, to_address AS token, from_address AS sender,
           '0x' || substr(input, 35, 40) AS receiver, '0x' || substr(input, 75, 64) AS word
    FROM latest_transactions
    WHERE chain = 'main' AND status = '0x1' AND to_address IS NOT NULL AND left(input, 10) = '0x3b88ef57'
      AND length(input) >= 138
), compared AS (
    SELECT token, hex_number(word)::VARCHAR AS named, emitted
    FROM (SELECT transaction_hash, token, word, sum(amount)::VARCHAR AS emitted
          FROM calls LEFT JOIN transfers USING (transaction_hash, block_hash, token, sender, receiver)
          GROUP BY ALL)
)
SELECT token, count(*) AS calls, count(*) FILTER (named = emitted) AS matching,
       count(*) FILTER (named <> emitted) AS differing, count(*) FILTER (emitted IS NULL) AS silent
FROM compared
GROUP BY token
