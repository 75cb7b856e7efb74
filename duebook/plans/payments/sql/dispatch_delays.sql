SELECT date_trunc('month', issue_date)::DATE AS issue_month, count(*) AS invoices,
    count(*) FILTER (sent_date - issue_date BETWEEN 0 AND 7) AS prompt,
    count(*) FILTER (sent_date - issue_date > 7) AS delayed,
    count(*) FILTER (sent_date IS NULL OR sent_date < issue_date) AS unclear,
    avg(sent_date - issue_date) FILTER (sent_date >= issue_date) AS mean_days,
    coalesce(sum(amount) FILTER (sent_date - issue_date > 7), 0)::DECIMAL(28, 2) AS delayed_amount
FROM invoices
WHERE (is_pending OR is_collected) AND issue_date <= DATE '2026-03-02'
GROUP BY ALL
