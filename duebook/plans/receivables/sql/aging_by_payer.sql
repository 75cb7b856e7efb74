WITH bands AS (
    SELECT os_id,
        CASE WHEN age_days < 0 THEN 'future' WHEN age_days <= 45 THEN '0-45' WHEN age_days <= 90 THEN '46-90'
            WHEN age_days <= 180 THEN '91-180' WHEN age_days <= 365 THEN '181-365' ELSE 'over_365' END AS band,
        payer, count(*) AS invoices, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount, max(age_days) AS max_age_days
    FROM pending
    GROUP BY ALL
)
SELECT *, amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY os_id), 0)::DOUBLE AS payer_share
FROM bands
