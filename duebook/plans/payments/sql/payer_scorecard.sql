WITH rated AS (
    SELECT v_os.os_id, os_nombre AS payer, count(id) AS sent,
        count(*) FILTER (is_collected AND days_to_pay BETWEEN 0 AND 60) AS on_time,
        count(*) FILTER (is_collected AND days_to_pay > 60) AS late,
        count(*) FILTER (is_collected AND coalesce(days_to_pay, -1) < 0) AS unclear,
        count(*) FILTER (is_pending) AS unpaid,
        on_time / nullif(sent, 0) AS on_time_rate,
        coalesce(sum(amount) FILTER (is_pending), 0)::DECIMAL(28, 2) AS unpaid_amount
    FROM v_os
    LEFT JOIN invoices ON invoices.os_id = v_os.os_id AND year(sent_date) = 2025 AND (is_pending OR is_collected)
    GROUP BY v_os.os_id, os_nombre
)
SELECT *,
    CASE WHEN sent > 0
        THEN 1 + (SELECT count(*) FROM rated AS other WHERE other.on_time_rate > rated.on_time_rate) END::INT AS place
FROM rated
