SELECT prestacion_id AS service_id, coalesce(assignment_rows, 0) AS assignments, gap_days,
    CASE
        WHEN prestacion_estado IS DISTINCT FROM 1 THEN 'inactive'
        WHEN prestacion_pa IS NOT NULL THEN 'staffed'
        WHEN plain_type IS NULL THEN 'no_type'
        WHEN plain_type = 'TERAPIAS' THEN 'excluded_type'
        WHEN prestacion_alumno IS NULL THEN 'no_client'
        WHEN prestacion_alumno = 522 THEN 'excluded_client'
        WHEN gap_days IS NULL THEN 'no_date'
        WHEN gap_days <= 60 THEN 'recent'
        ELSE 'reported'
    END AS reason
FROM service_gaps
