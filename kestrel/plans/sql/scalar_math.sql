-- Arithmetic, casts, rounding and floor per sale line.
SELECT item_id,
       order_id % 10 AS order_mod_10,
       CAST(quantity + 10 AS INTEGER) AS quantity_plus_10,
       price * quantity AS revenue,
       CASE WHEN quantity <> 0 THEN price / quantity END AS price_per_quantity,
       CASE WHEN NOT isnan(price) THEN CAST(trunc(price) AS INTEGER) END AS price_int,
       round(price * quantity, 2) AS revenue_rounded,
       CASE WHEN NOT isnan(price) THEN CAST(floor(price) AS BIGINT) END AS price_floor
FROM line_items
