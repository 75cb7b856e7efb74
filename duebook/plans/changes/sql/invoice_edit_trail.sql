WITH states AS (
    SELECT id, cambio_id, cambio_ts, is_deleted,
        CASE WHEN NOT is_deleted THEN [nrocomprobante, imptotal::TEXT, cbtefch, fec_envio_os, cobro_fec,
            factura_cobro_descrip, mes_anio, os_id::TEXT, prestacion_id::TEXT, factura_obs] END AS later
    FROM versions
),
edits AS (
    SELECT *, lag(later) OVER (PARTITION BY id ORDER BY cambio_ts NULLS FIRST, cambio_id) AS earlier FROM states
)
SELECT cambio_id,
    ['nrocomprobante', 'imptotal', 'cbtefch', 'fec_envio_os', 'cobro_fec', 'factura_cobro_descrip', 'mes_anio',
        'os_id', 'prestacion_id', 'factura_obs'][place] AS column_name,
    id, cambio_ts AS changed_ts, earlier[place] AS old_value, later[place] AS new_value, is_deleted AS deleted,
    coalesce(earlier[4], '') <> '' AS after_sending
FROM edits, range(1, 11) AS places(place)
WHERE earlier IS NOT NULL AND earlier[place] IS DISTINCT FROM later[place]
