WITH RECURSIVE links AS (
    SELECT child.id, max(parent.id) AS parent_id
    FROM invoices AS child
    JOIN invoices AS parent
        ON parent.invoice_no = nullif(regexp_extract(child.notes, '^Reemplaza a (\d{5}-\d{8})', 1), '')
        AND parent.id < child.id
    GROUP BY child.id
),
ancestors(id, root_id, depth) AS (
    SELECT id, parent_id, 1 FROM links
    UNION ALL
    SELECT ancestors.id, parent_id, depth + 1 FROM ancestors JOIN links ON links.id = root_id
)
SELECT ancestors.id, root_id, depth, issue_date AS root_issue_date,
    (DATE '2026-03-02' - issue_date)::INT AS true_age_days,
    ancestors.id NOT IN (SELECT parent_id FROM links) AS is_latest
FROM ancestors JOIN invoices ON invoices.id = root_id
WHERE root_id NOT IN (SELECT id FROM links)
