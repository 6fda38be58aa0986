SELECT min(id) AS id, * EXCLUDE (id), count(*) AS copies FROM line_arrivals GROUP BY ALL
