SELECT id, fec_envio_os AS sent, sent_date, cobro_fec AS paid, paid_date FROM invoices
