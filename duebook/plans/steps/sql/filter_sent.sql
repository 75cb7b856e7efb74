SELECT id, fec_envio_os AS sent FROM invoices WHERE fec_envio_os IS NOT NULL
