-- uses: classified_observations, storms_severity_dim, storms_location_dim
SELECT o.*, s.severity_id, l.location_id
FROM classified_observations o
LEFT JOIN storms_severity_dim s
       ON o.storm_id IS NOT DISTINCT FROM s.storm_id AND o.storm_name = s.storm_name
      AND o.storm_year IS NOT DISTINCT FROM s.storm_year
      AND o.category IS NOT DISTINCT FROM s.category
LEFT JOIN storms_location_dim l
       ON o.storm_id IS NOT DISTINCT FROM l.storm_id AND o.storm_name = l.storm_name
      AND o.storm_type IS NOT DISTINCT FROM l.storm_type
      AND o.storm_state_code = l.storm_state_code
