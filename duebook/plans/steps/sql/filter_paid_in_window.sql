SELECT id, fec_envio_os AS sent, cobro_fec AS paid FROM invoices WHERE days_to_pay BETWEEN 0 AND 60
