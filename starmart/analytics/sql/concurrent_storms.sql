-- uses: storm_summary
SELECT a.storm_id AS storm_id_a, b.storm_id AS storm_id_b,
       greatest(a.first_seen, b.first_seen) AS overlap_start,
       least(a.last_seen, b.last_seen) AS overlap_end,
       date_diff('minute', overlap_start, overlap_end) AS overlap_minutes,
       a.peak_category >= 1 AND b.peak_category >= 1 AS both_hurricanes
FROM storm_summary a
JOIN storm_summary b
  ON a.basin = b.basin AND a.storm_id < b.storm_id
 AND a.first_seen <= b.last_seen AND b.first_seen <= a.last_seen
