WITH turns AS (
    SELECT id, cambio_ts, is_deleted, plain_status
    FROM held_versions
    WINDOW in_time AS (PARTITION BY id ORDER BY cambio_ts NULLS FIRST)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER in_time
        OR plain_status IS DISTINCT FROM lag(plain_status) OVER in_time
)
SELECT id, (count(*) FILTER (NOT is_deleted) OVER in_time)::INT AS version_no, plain_status AS status,
    cambio_ts AS valid_from, lead(cambio_ts) OVER in_time AS valid_to
FROM turns
WINDOW in_time AS (PARTITION BY id ORDER BY cambio_ts NULLS FIRST)
QUALIFY NOT is_deleted
