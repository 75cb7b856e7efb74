WITH debts AS (
    SELECT client_id, count(*) AS overdue_invoices, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS overdue_amount,
        max(age_days) AS max_age_days
    FROM overdue
    GROUP BY ALL
),
gaps AS (SELECT client_id, count(*) AS unstaffed_services, max(gap_days) AS max_gap_days FROM unstaffed GROUP BY ALL)
SELECT * FROM debts JOIN gaps USING (client_id)
