WITH turns AS (
    SELECT id, cambio_ts, is_pending, is_collected, lag({invoice_no: invoice_no, os_id: os_id, amount: amount})
        OVER in_time AS earlier
    FROM held_versions
    WINDOW in_time AS (PARTITION BY id ORDER BY cambio_ts NULLS FIRST)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER in_time
        OR plain_status IS DISTINCT FROM lag(plain_status) OVER in_time
)
SELECT id, earlier.invoice_no, earlier.os_id, os_nombre AS payer, earlier.amount,
    lag(cambio_ts) OVER in_time AS collected_ts, cambio_ts AS bounced_ts, lead(cambio_ts) OVER in_time AS resolved_ts
FROM turns LEFT JOIN v_os ON v_os.os_id = earlier.os_id
WINDOW in_time AS (PARTITION BY id ORDER BY cambio_ts NULLS FIRST)
QUALIFY is_pending AND lag(is_collected) OVER in_time
