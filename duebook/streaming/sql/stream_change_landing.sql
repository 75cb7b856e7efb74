SELECT cambio_ts::DATE AS change_day, count(*) AS changes,
    count(*) FILTER (operacion = 'I') AS inserts,
    count(*) FILTER (operacion = 'U') AS updates,
    count(*) FILTER (operacion = 'D') AS deletes,
    count(DISTINCT id) AS invoices,
    count(*) FILTER (delay > 3600) AS late_changes,
    max(delay) AS max_delay_seconds
FROM (SELECT *, floor((epoch_us(recibido_ts) - epoch_us(cambio_ts)) / 1e6)::BIGINT AS delay FROM changes)
GROUP BY ALL
