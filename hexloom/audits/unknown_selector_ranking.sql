SELECT *, selector IN (SELECT method_id FROM method_fragments) AS is_listed, row_number() OVER busiest_first AS rank,
       sum(calls) OVER busiest_first / sum(calls) OVER () AS cumulative_share
FROM (
    SELECT left(input, 10) AS selector, count(*) AS calls, count(DISTINCT to_address) AS contracts,
           min(height) AS first_block
    FROM traces
    WHERE type NOT IN ('CREATE', 'CREATE2') AND length(input) >= 10
      AND left(input, 10) NOT IN (SELECT fragment_id FROM readable_fragments WHERE catalogue = 'method')
    GROUP BY ALL
)
WINDOW busiest_first AS (ORDER BY calls DESC, selector)
