SELECT service_id, client, last_end_date, gap_days
FROM unstaffed
ORDER BY gap_days
