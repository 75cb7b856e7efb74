SELECT id, cbtefch AS issued,
    (DATE '2026-03-02' - cbtefch::DATE - (cbtefch::TIME > TIME '11:00:00')::INT)::INT AS age_days
FROM v_comprobantes_dt
