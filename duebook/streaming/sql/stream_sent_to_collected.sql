WITH numbered AS (SELECT *, row_number() OVER (ORDER BY cambio_ts, cambio_id) AS place FROM changes),
sendings AS (
    SELECT id, min(place) AS sent_place, min(cambio_ts) AS sent_ts
    FROM numbered
    WHERE is_pending AND fec_envio_os <> ''
    GROUP BY id
)
SELECT id, sent_ts, cambio_ts AS collected_ts, (cambio_ts::DATE - sent_ts::DATE)::INT AS days_between, os_id, amount
FROM numbered JOIN sendings USING (id)
WHERE is_collected AND place > sent_place
QUALIFY place = min(place) OVER (PARTITION BY id) AND days_between BETWEEN 0 AND 60
