WITH RECURSIVE first_services AS (
    SELECT prestacion_alumno AS client_id, trim(upper(strip_accents(alumno_nombre)), ' ') AS first_name,
        trim(upper(strip_accents(alumno_apellido)), ' ') AS surname
    FROM services
    WHERE prestacion_alumno <> 522
    QUALIFY prestacion_id = min(prestacion_id) OVER (PARTITION BY prestacion_alumno)
),
clients AS (SELECT * FROM first_services WHERE first_name <> '' AND surname <> ''),
-- Written out because levenshtein() counts bytes, not characters.
links AS (
    SELECT a.client_id, b.client_id AS other_id
    FROM clients AS a JOIN clients AS b USING (surname)
    WHERE list_bool_or([
        a.first_name[:n - 1] = b.first_name[:n - 1] AND (
            a.first_name[n + 1:] IN (b.first_name[n + 1:], b.first_name[n:]) OR a.first_name[n:] = b.first_name[n + 1:])
        FOR n IN generate_series(1, greatest(length(a.first_name), length(b.first_name)))])
),
reached(client_id, other_id) AS (
    SELECT * FROM links
    UNION
    SELECT reached.client_id, links.other_id FROM reached JOIN links ON links.client_id = reached.other_id
)
SELECT client_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY client_id
HAVING cluster_size > 1
