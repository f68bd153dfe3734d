-- uses: state_ref, wind_bands, namesake_pairs
SELECT 'state_ref' AS table_name, count(*) AS row_count,
       min(state_id) AS min_id, max(state_id) AS max_id
FROM state_ref
UNION ALL
SELECT 'wind_scale_ref', count(*), NULL, NULL FROM wind_bands
UNION ALL
SELECT 'baby_names_fact', count(*), min(baby_name_id), max(baby_name_id) FROM baby_names_fact
UNION ALL
SELECT 'storms_by_name_dim', count(*), NULL, NULL FROM storms_by_name_dim
UNION ALL
SELECT 'storms_location_dim', count(*), min(location_id), max(location_id) FROM storms_location_dim
UNION ALL
SELECT 'storms_severity_dim', count(*), min(severity_id), max(severity_id) FROM storms_severity_dim
UNION ALL
SELECT 'storms_metadata_fact', count(*), min(storm_meta_id), max(storm_meta_id)
FROM storms_metadata_fact
UNION ALL
SELECT 'storms_baby_names_fact', count(*), min(0), nullif(count(*), 0) - 1 FROM namesake_pairs
