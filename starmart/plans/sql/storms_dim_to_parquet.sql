-- uses: storms_by_name_dim
SELECT storm_year, count(*) AS row_count, count(DISTINCT storm_id) AS storm_count,
       count(storm_state_code) AS rows_with_state, sum(length(storm_name))::BIGINT AS name_length,
       coalesce(sum(max_sustained_wind_kt::BIGINT), 0)::BIGINT AS wind_sum
FROM storms_by_name_dim
GROUP BY storm_year
