WITH states AS (
    SELECT id, run_ts::DATE AS run_date, amount, is_deleted, is_collected,
        coalesce(
            is_pending AND year(strict_issue_date) IN (2025, 2026) AND run_date - strict_issue_date > 45
            AND os_id IN (SELECT os_id FROM v_os) AND prestacion_id IN (SELECT prestacion_id FROM services),
            false) AS is_overdue
    FROM held_versions
    JOIN generate_series(TIMESTAMP '2026-03-02 11:00:00', TIMESTAMP '2026-06-01 11:00:00', INTERVAL 7 DAY)
        AS runs(run_ts) ON held_from <= run_ts AND run_ts < held_until
)
SELECT this_week.run_date,
    CASE
        WHEN this_week.is_overdue AND last_week.is_overdue THEN 'stayed'
        WHEN this_week.is_overdue THEN 'entered'
        WHEN this_week.is_deleted THEN 'deleted'
        WHEN this_week.is_collected THEN 'collected'
        ELSE 'other_exit'
    END AS movement,
    count(*) AS invoices,
    coalesce(sum(if(this_week.is_overdue, this_week.amount, last_week.amount)), 0)::DECIMAL(28, 2) AS amount
FROM states AS this_week
LEFT JOIN states AS last_week ON last_week.id = this_week.id AND last_week.run_date = this_week.run_date - 7
WHERE this_week.run_date > DATE '2026-03-02' AND (this_week.is_overdue OR last_week.is_overdue)
GROUP BY ALL
