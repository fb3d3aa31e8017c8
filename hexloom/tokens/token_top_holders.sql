SELECT token, row_number() OVER (PARTITION BY token ORDER BY balances.balance DESC, holder)::INTEGER AS rank, holder,
       balances.balance::VARCHAR AS balance, count(*) OVER (PARTITION BY token) AS holders,
       balances.balance::DOUBLE / sum(balances.balance::DOUBLE) OVER (PARTITION BY token) AS share
FROM balances
WHERE balances.balance::DOUBLE > 0
QUALIFY rank <= 10
