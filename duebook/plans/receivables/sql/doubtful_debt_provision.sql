WITH RECURSIVE own_shares AS (
    SELECT os_id, from_band, to_band, count(*) / sum(count(*)) OVER (PARTITION BY os_id, from_band) AS share
    FROM band_moves
    GROUP BY ROLLUP (os_id), from_band, to_band
),
shares AS (
    SELECT * FROM own_shares
    UNION ALL
    SELECT payers.os_id, from_band, to_band, share
    FROM (SELECT DISTINCT os_id FROM band_moves) AS payers, own_shares AS pooled
    WHERE pooled.os_id IS NULL AND NOT EXISTS (
        SELECT 1 FROM own_shares AS own WHERE own.os_id = payers.os_id AND own.from_band = pooled.from_band)
),
-- The chance that an invoice from a band arrives in a state with exactly its nth move.
arrivals(os_id, band, step, reached, chance) AS (
    SELECT os_id, from_band, 1, to_band, share FROM shares
    UNION ALL
    SELECT arrivals.os_id, band, step + 1, to_band, sum(chance * share)
    FROM arrivals JOIN shares ON shares.os_id IS NOT DISTINCT FROM arrivals.os_id AND from_band = reached
    WHERE step < 12
    GROUP BY ALL
),
chances AS (
    SELECT os_id, band, coalesce(sum(chance) FILTER (reached = 'paid'), 0) AS chance FROM arrivals GROUP BY ALL
),
owed AS (
    SELECT os_id,
        CASE WHEN age <= 45 THEN '0-45' WHEN age <= 90 THEN '46-90' WHEN age <= 180 THEN '91-180' ELSE 'over_180' END
            AS band,
        count(*) AS invoices, sum(amount)::DECIMAL(28, 2) AS amount
    FROM (SELECT *, DATE '2026-03-02' - issue_date AS age FROM booked WHERE paid_date IS NULL)
    WHERE age >= 0
    GROUP BY ALL
)
SELECT owed.*, coalesce(own.chance, pooled.chance, 0) AS paid_chance, amount::DOUBLE * (1 - paid_chance) AS provision
FROM owed
LEFT JOIN chances AS own ON own.os_id = owed.os_id AND own.band = owed.band
LEFT JOIN chances AS pooled ON pooled.os_id IS NULL AND pooled.band = owed.band
