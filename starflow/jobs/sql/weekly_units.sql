SELECT produto_key, date_trunc('week', salesdate)::DATE AS week_start, sum(qty)::BIGINT AS units
FROM fsellout JOIN dim_data USING (data_key)
GROUP BY ALL
