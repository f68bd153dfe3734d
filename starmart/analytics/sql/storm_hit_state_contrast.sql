-- uses: storm_summary, hit_states, name_counts
WITH namesakes AS (
    SELECT s.storm_id, storm_name, births, birth_year < season AS is_before,
           h.storm_id IS NOT NULL AS was_hit
    FROM storm_summary s
    LEFT JOIN name_counts ON birth_name = storm_name AND abs(birth_year - season) BETWEEN 1 AND 3
    LEFT JOIN hit_states h ON h.storm_id = s.storm_id AND storm_state_code = birth_state_code
    WHERE storm_name IS NOT NULL AND states_hit > 0)
SELECT storm_id, storm_name,
       sum(if(was_hit AND is_before, births, 0))::BIGINT AS hit_before,
       sum(if(was_hit AND NOT is_before, births, 0))::BIGINT AS hit_after,
       sum(if(NOT was_hit AND is_before, births, 0))::BIGINT AS other_before,
       sum(if(NOT was_hit AND NOT is_before, births, 0))::BIGINT AS other_after,
       CASE WHEN least(hit_before, other_before, other_after) > 0
            THEN (hit_after / hit_before) / (other_after / other_before) END AS contrast
FROM namesakes
GROUP BY storm_id, storm_name
