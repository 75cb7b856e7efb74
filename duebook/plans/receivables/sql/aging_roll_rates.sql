SELECT month_end, from_band, to_band, count(*) AS invoices, sum(amount)::DECIMAL(28, 2) AS amount,
    count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_band) AS roll_rate
FROM band_moves
GROUP BY month_end, from_band, to_band
