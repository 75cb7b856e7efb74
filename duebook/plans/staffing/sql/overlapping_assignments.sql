WITH worked AS (
    SELECT service_id,
        unnest(generate_series(first_day, least(final_day, DATE '2026-03-02'), INTERVAL 1 DAY))::DATE AS worked_day
    FROM assignments
),
crowded AS (SELECT service_id, worked_day, count(*) AS running FROM worked GROUP BY ALL HAVING running > 1)
SELECT service_id, count(*)::INT AS overlap_days, min(worked_day) AS first_overlap, max(worked_day) AS last_overlap,
    max(running) AS peak
FROM crowded
GROUP BY service_id
