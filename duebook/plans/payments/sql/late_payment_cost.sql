WITH priced AS (SELECT * FROM invoices WHERE (is_pending OR is_collected) AND amount > 0),
months AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2026-03-01', INTERVAL 1 MONTH))::DATE AS month_start
),
fees AS (
    SELECT prestacion_id, month_start, max(amount)::DOUBLE AS fee
    FROM priced JOIN months ON period = strftime(month_start, '%m-%Y')
    GROUP BY ALL
),
rises AS (
    SELECT later.month_start, list_sort(list(later.fee / earlier.fee))[(count(*) + 1) // 2] AS rise
    FROM fees AS later JOIN fees AS earlier
        ON later.prestacion_id = earlier.prestacion_id AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
    GROUP BY ALL
),
levels AS (
    SELECT month_start, product(coalesce(rise, 1)) OVER (ORDER BY month_start) AS price_level
    FROM months LEFT JOIN rises USING (month_start)
),
losses AS (
    SELECT os_id, amount, is_pending, issued.month_start AS issue_month, issued.price_level,
        amount::DOUBLE * (1 - issued.price_level / ended.price_level) AS loss
    FROM (SELECT *, if(is_pending, DATE '2026-03-02', paid_date) AS wait_end FROM priced)
    JOIN levels AS issued ON issued.month_start = date_trunc('month', issue_date)
    JOIN levels AS ended ON ended.month_start = date_trunc('month', wait_end)
    WHERE os_id IS NOT NULL AND wait_end BETWEEN issue_date AND DATE '2026-03-02'
)
SELECT os_id, issue_month, price_level, count(*) AS invoices, sum(amount)::DECIMAL(28, 2) AS amount,
    sum(if(is_pending, loss, 0)) AS pending_loss, sum(if(is_pending, 0, loss)) AS collected_loss
FROM losses
GROUP BY ALL
