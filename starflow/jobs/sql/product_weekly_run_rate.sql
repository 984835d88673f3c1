-- uses: weekly_units
SELECT produto_key, w.week_start, w.units,
       sum(if(w.week_start - o.week_start = 7, o.units, 0))::BIGINT AS previous_week_units,
       sum(if(w.week_start - o.week_start = 364, o.units, 0))::BIGINT AS year_ago_units,
       sum(if(w.week_start - o.week_start BETWEEN 0 AND 21, o.units, 0)) / 4 AS run_rate
FROM weekly_units w JOIN weekly_units o USING (produto_key)
GROUP BY ALL
