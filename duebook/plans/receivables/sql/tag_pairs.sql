WITH tagged AS (
    SELECT id, tag, is_pending, count(*) OVER (PARTITION BY tag) AS with_tag
    FROM invoice_tags JOIN invoices USING (id)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS invoices,
    count(*)::DOUBLE * (SELECT count(DISTINCT id) FROM tagged) / (a.with_tag * b.with_tag) AS lift,
    avg(a.is_pending::INT) AS pending_share
FROM tagged AS a JOIN tagged AS b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.with_tag, b.with_tag
HAVING count(*) >= 5
