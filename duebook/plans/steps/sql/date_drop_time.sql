SELECT id, cbtefch::DATE AS issued, fec_envio_os AS sent, cobro_fec::DATE AS paid FROM v_comprobantes_dt
