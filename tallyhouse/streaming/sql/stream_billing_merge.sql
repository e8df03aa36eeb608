SELECT invoice_id, line_no, account_id, product, status, amount_cents, booked_on FROM live_lines
