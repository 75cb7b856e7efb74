SELECT id, nrocomprobante, imptotal, cbtefch, fec_envio_os, cobro_fec, factura_cobro_descrip, mes_anio, os_id,
    prestacion_id, factura_obs, cambio_id AS last_change_id
FROM final_invoices
