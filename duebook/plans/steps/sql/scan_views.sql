WITH cells AS (
    SELECT 'v_comprobantes' AS table_name, * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM v_comprobantes) ON COLUMNS(*))
    UNION ALL
    SELECT 'v_etiquetas_facturas', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM v_etiquetas_facturas) ON COLUMNS(*))
    UNION ALL
    SELECT 'v_os', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM v_os) ON COLUMNS(*))
    UNION ALL
    SELECT 'v_prestaciones', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM v_prestaciones) ON COLUMNS(*))
    UNION ALL
    SELECT 'v_asignaciones_pa', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM v_asignaciones_pa) ON COLUMNS(*))
),
sizes(table_name, row_count) AS (
    SELECT 'v_comprobantes', count(*) FROM v_comprobantes
    UNION ALL SELECT 'v_etiquetas_facturas', count(*) FROM v_etiquetas_facturas
    UNION ALL SELECT 'v_os', count(*) FROM v_os
    UNION ALL SELECT 'v_prestaciones', count(*) FROM v_prestaciones
    UNION ALL SELECT 'v_asignaciones_pa', count(*) FROM v_asignaciones_pa
)
SELECT sizes.table_name AS view_name, column_name, row_count, row_count - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    CASE WHEN data_type = 'VARCHAR' THEN coalesce(sum(strlen(value)), 0)::BIGINT END AS text_bytes
FROM sizes
JOIN information_schema.columns USING (table_name)
LEFT JOIN cells ON cells.table_name = sizes.table_name AND cells.name = column_name
GROUP BY sizes.table_name, column_name, row_count, data_type
