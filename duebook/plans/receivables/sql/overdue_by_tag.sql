WITH tagged AS (
    SELECT coalesce(tag, '') AS tag, amount, age_days, count(*) OVER (PARTITION BY id) AS tag_count
    FROM overdue LEFT JOIN invoice_tags USING (id)
)
SELECT tag, count(*) AS invoices, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS full_amount,
    coalesce(fsum(amount::DOUBLE / tag_count), 0) AS split_amount, avg(age_days) AS mean_age_days
FROM tagged
GROUP BY tag
