-- uses: weekly_units
WITH calendar AS (
  SELECT produto_key, first_week,
         unnest(range(((SELECT max(week_start) FROM weekly_units) - first_week) // 7 + 1)) AS x
  FROM (SELECT produto_key, min(week_start) AS first_week FROM weekly_units GROUP BY ALL)
), series AS (
  SELECT c.*, coalesce(units, 0) AS y
  FROM calendar c
  LEFT JOIN weekly_units w ON w.produto_key = c.produto_key AND week_start = first_week + 7 * x::INT
)
SELECT produto_key, first_week, count(*)::INTEGER AS weeks, avg(y) AS mean_units,
       regr_slope(y, x) AS slope, if(min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared
FROM series
GROUP BY ALL
HAVING count(*) >= 8
