-- UTC date and hour of each sale, and the sale time shifted back by item_id mod 72 hours.
SELECT item_id, ts,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS ds,
       CAST(date_part('hour', ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       ts - to_hours(CAST((item_id % 72 + 72) % 72 AS INTEGER)) AS ts_shifted
FROM line_items
