WITH overdue_spells AS (
    SELECT id, os_id, amount, held_until,
        greatest(held_from, (strict_issue_date + 46)::TIMESTAMP, TIMESTAMP '2026-03-02 11:00:00') AS alert_ts
    FROM held_versions
    WHERE is_pending AND strict_issue_date IS NOT NULL
        AND alert_ts < held_until AND alert_ts <= TIMESTAMP '2026-06-01 11:00:00'
)
SELECT id, alert_ts, os_id, amount,
    max(held_until) OVER (PARTITION BY id) > TIMESTAMP '2026-06-01 11:00:00' AS still_overdue
FROM overdue_spells
QUALIFY alert_ts = min(alert_ts) OVER (PARTITION BY id) AND alert_ts > TIMESTAMP '2026-03-02 11:00:00'
