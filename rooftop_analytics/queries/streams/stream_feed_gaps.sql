SELECT site_id, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY site_id ORDER BY received_at) AS silent_until,
       (epoch_us(silent_until) - epoch_us(received_at)) / 3.6e9 AS hours
FROM (SELECT DISTINCT site_id, received_at FROM readings)
QUALIFY hours > 48
