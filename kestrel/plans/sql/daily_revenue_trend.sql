-- Daily revenue per country, its change from the day before and its seven-day average.
WITH daily AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS ds, country,
         round(coalesce(sum(price * quantity), 0), 2) AS revenue
  FROM line_items
  WHERE price > 50 AND country IN ('CA', 'US') AND ts IS NOT NULL
  GROUP BY 1, 2
),
firsts AS (SELECT country, min(ds) AS first_ds FROM daily GROUP BY country)
SELECT d.ds, d.country, d.revenue,
       CASE WHEN d.ds > f.first_ds
            THEN round(d.revenue - coalesce((SELECT sum(p.revenue) FROM daily p WHERE p.country = d.country AND p.ds = d.ds - 1), 0), 2)
       END AS revenue_change,
       (SELECT sum(p.revenue) FROM daily p WHERE p.country = d.country AND p.ds BETWEEN d.ds - 6 AND d.ds)
         / least(7, d.ds - f.first_ds + 1) AS revenue_avg_7d
FROM daily d JOIN firsts f ON d.country = f.country
