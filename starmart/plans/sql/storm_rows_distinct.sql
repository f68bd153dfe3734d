-- uses: storms_by_name_dim
SELECT *, count(*) AS copies FROM storms_by_name_dim GROUP BY ALL
