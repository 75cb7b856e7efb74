WITH RECURSIVE shares AS (
    SELECT os_id, from_band, to_band, sum(count(*)) OVER (PARTITION BY os_id, from_band)::BIGINT AS moves,
        count(*) / moves AS share
    FROM band_moves
    GROUP BY os_id, from_band, to_band
),
-- The chance that an invoice from a band arrives in a state with exactly its nth move.
arrivals(os_id, band, step, reached, chance) AS (
    SELECT os_id, from_band, 1, to_band, share FROM shares
    UNION ALL
    SELECT arrivals.os_id, band, step + 1, to_band, sum(chance * share)
    FROM arrivals JOIN shares ON shares.os_id = arrivals.os_id AND from_band = reached
    WHERE step < 12
    GROUP BY ALL
),
horizons AS (
    SELECT DISTINCT os_id, from_band AS band, unnest(range(1, 13))::INT AS months_ahead, moves FROM shares
)
SELECT os_id, band, months_ahead, moves,
    coalesce(sum(chance) FILTER (reached = 'paid' AND step <= months_ahead), 0) AS paid_chance
FROM horizons JOIN arrivals USING (os_id, band)
GROUP BY os_id, band, months_ahead, moves
