WITH steps AS (
    SELECT date_trunc('month', cambio_ts) AS month_start, os_id, coalesce(amount, 0) AS owed, is_pending, is_collected,
        lag(os_id) OVER in_time AS old_os_id, lag(coalesce(amount, 0)) OVER in_time AS was_owed,
        lag(is_pending, 1, false) OVER in_time AS was_pending, lag(is_deleted, 1, true) OVER in_time AS is_new
    FROM versions
    WINDOW in_time AS (PARTITION BY id ORDER BY cambio_ts NULLS FIRST, cambio_id)
),
entries(month_start, kind, os_id, amount) AS (
    SELECT month_start, if(is_new, 'billed', 'reopened'), os_id, owed FROM steps WHERE is_pending AND NOT was_pending
    UNION ALL SELECT month_start, if(is_collected, 'collected', 'removed'), old_os_id, -was_owed
        FROM steps WHERE was_pending AND NOT is_pending
    UNION ALL SELECT month_start, 'transferred', old_os_id, -was_owed FROM steps WHERE was_pending AND is_pending
    UNION ALL SELECT month_start, 'transferred', os_id, was_owed FROM steps WHERE was_pending AND is_pending
    UNION ALL SELECT month_start, 'corrected', os_id, owed - was_owed FROM steps WHERE was_pending AND is_pending
),
months AS (SELECT unnest(generate_series(DATE '2026-03-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS month_start),
-- The balances are taken from the invoices as they stood, not from the movements.
figures AS (
    SELECT * FROM entries
    UNION ALL SELECT month_start, 'opening', os_id, amount FROM held_versions, months
        WHERE is_pending AND held_from < month_start AND held_until >= month_start
    UNION ALL SELECT month_start, 'closing', os_id, amount FROM held_versions, months
        WHERE is_pending AND held_from < month_start + INTERVAL 1 MONTH AND held_until >= month_start + INTERVAL 1 MONTH
    UNION ALL SELECT DISTINCT month_start, NULL, os_id, 0 FROM versions, months WHERE is_pending
)
SELECT os_id, month_start::DATE AS month_start,
    sum(if(kind = 'opening', coalesce(amount, 0), 0))::DECIMAL(28, 2) AS opening,
    sum(if(kind = 'billed', amount, 0))::DECIMAL(28, 2) AS billed,
    sum(if(kind = 'reopened', amount, 0))::DECIMAL(28, 2) AS reopened,
    sum(if(kind = 'collected', amount, 0))::DECIMAL(28, 2) AS collected,
    sum(if(kind = 'removed', amount, 0))::DECIMAL(28, 2) AS removed,
    sum(if(kind = 'transferred', amount, 0))::DECIMAL(28, 2) AS transferred,
    sum(if(kind = 'corrected', amount, 0))::DECIMAL(28, 2) AS corrected,
    sum(if(kind = 'closing', coalesce(amount, 0), 0))::DECIMAL(28, 2) AS closing
FROM figures JOIN months USING (month_start)
GROUP BY ALL
