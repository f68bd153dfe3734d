-- uses: storm_name_effect
SELECT e.peak_category, states_hit > 0 AS reached_land, count(*) AS storm_count,
       sum(births_before)::BIGINT AS births_before, sum(births_after)::BIGINT AS births_after,
       avg(share_ratio) AS mean_ratio, median(share_ratio) AS median_ratio,
       count(*) FILTER (e.births_after < e.births_before) AS fewer_births_count
FROM storm_name_effect e JOIN storm_summary USING (storm_id)
WHERE share_ratio IS NOT NULL
GROUP BY 1, 2
