WITH payers AS (
    SELECT os_id, count(*) AS invoices, list(days_to_pay ORDER BY days_to_pay) AS ascending,
        avg(days_to_pay) AS mean_days,
        sum(days_to_pay * amount::DOUBLE) FILTER (amount > 0) / sum(amount::DOUBLE) FILTER (amount > 0) AS weighted_days
    FROM payments
    GROUP BY os_id
)
SELECT os_id, invoices,
    ascending[(50 * invoices + 99) // 100] AS p50,
    ascending[(90 * invoices + 99) // 100] AS p90,
    ascending[(99 * invoices + 99) // 100] AS p99,
    mean_days, weighted_days
FROM payers
