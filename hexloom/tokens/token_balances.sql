SELECT * REPLACE (balance::VARCHAR AS balance) FROM balances WHERE balance::DOUBLE <> 0
