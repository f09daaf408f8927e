-- The days on which each user has a count above 0, with their sum.
SELECT user_id, used_on, sum(transactions)::BIGINT AS transactions
FROM account_uses JOIN account_register USING (account_id)
WHERE user_id IS NOT NULL AND used_on BETWEEN DATE '2010-01-01' AND DATE '2024-06-30'
GROUP BY ALL
