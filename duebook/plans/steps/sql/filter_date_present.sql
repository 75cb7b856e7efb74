SELECT id, cbtefch AS issued FROM invoices WHERE cbtefch <> ''
