WITH laid_out AS (
    SELECT id, os_id, amount, sum(amount) OVER (ORDER BY id)::DECIMAL(28, 2) AS running_amount
    FROM invoices
    WHERE is_pending AND amount > 0
),
-- Each selection point, times 400 so that it stays exact.
points AS (SELECT (2 * k - 1) * (SELECT sum(amount) FROM laid_out) AS point FROM generate_series(1, 200) AS numbers(k))
SELECT id, os_id, amount, running_amount, count(*)::INT AS hits
FROM laid_out JOIN points ON point > 400 * (running_amount - amount) AND point <= 400 * running_amount
GROUP BY ALL
