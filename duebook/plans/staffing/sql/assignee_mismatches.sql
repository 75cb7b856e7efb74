WITH counted AS (
    SELECT prestacion_id, prestacion_pa AS assignee_id, prestacion_estado IS NOT DISTINCT FROM 1 AS active, (
        SELECT count(*) FROM assignments
        WHERE service_id = prestacion_id AND DATE '2026-03-02' BETWEEN first_day AND final_day
    ) AS running
    FROM services
)
SELECT prestacion_id AS service_id, assignee_id, running,
    CASE
        WHEN active AND assignee_id IS NOT NULL AND running = 0 THEN 'assignee_without_assignment'
        WHEN active AND assignee_id IS NULL AND running > 0 THEN 'assignment_without_assignee'
        WHEN NOT active AND (assignee_id IS NOT NULL OR running > 0) THEN 'inactive_but_staffed'
    END AS problem
FROM counted
WHERE problem IS NOT NULL
