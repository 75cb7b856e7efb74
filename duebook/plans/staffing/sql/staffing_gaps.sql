WITH bounds AS (
    SELECT prestacion_id AS service_id, prestacion_estado AS state, prestacion_fec_pase_activo AS activated
    FROM services
),
-- A gap starts at the activation or on the day after an assignment, unless that day is covered.
starts AS (
    SELECT *
    FROM (
        SELECT *, activated AS gap_start FROM bounds
        UNION SELECT bounds.*, final_day + 1 FROM bounds JOIN assignments USING (service_id)
    ) AS candidate
    WHERE gap_start BETWEEN activated AND DATE '2026-03-02' AND NOT EXISTS (
        SELECT 1 FROM assignments
        WHERE assignments.service_id = candidate.service_id AND gap_start BETWEEN first_day AND final_day)
),
gaps AS (
    SELECT *, least(DATE '2026-03-02', (
        SELECT min(first_day) - 1 FROM assignments
        WHERE assignments.service_id = starts.service_id AND first_day > gap_start)) AS gap_end
    FROM starts
)
SELECT service_id, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days,
    gap_end = DATE '2026-03-02' AS ongoing, gap_days > 60 AS over_limit
FROM gaps
WHERE NOT ongoing OR state = 1
