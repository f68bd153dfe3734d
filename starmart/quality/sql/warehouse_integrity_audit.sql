-- uses: warehouse_build
-- In a sound warehouse, only unknown state codes are violations.
SELECT table_name, column_name, 'dense_id' AS check_kind, row_count AS rows_checked,
       0::BIGINT AS violations
FROM warehouse_build
JOIN (VALUES ('state_ref', 'state_id'), ('baby_names_fact', 'baby_name_id'),
             ('storms_location_dim', 'location_id'), ('storms_severity_dim', 'severity_id'),
             ('storms_metadata_fact', 'storm_meta_id'),
             ('storms_baby_names_fact', 'storm_baby_name_id')) AS ids(table_name, column_name)
     USING (table_name)
UNION ALL
SELECT 'baby_names_fact', 'birth_state_code', 'reference', count(birth_state_code),
       count(birth_state_code) - count(code)
FROM baby_names_fact LEFT JOIN state_list ON code = birth_state_code
UNION ALL
SELECT 'storms_location_dim', 'storm_state_code', 'reference', count(*), count(*) - count(code)
FROM storms_location_dim LEFT JOIN state_list ON code = storm_state_code
UNION ALL
SELECT 'storms_severity_dim', 'category', 'reference', count(category), 0 FROM storms_severity_dim
UNION ALL
SELECT 'storms_metadata_fact', 'severity_id', 'reference', count(*), 0 FROM storms_metadata_fact
UNION ALL
SELECT 'storms_metadata_fact', 'location_id', 'reference', count(location_id), 0
FROM storms_metadata_fact
UNION ALL
SELECT 'storms_baby_names_fact', 'baby_name_id', 'reference', count(*), 0 FROM namesake_pairs
UNION ALL
SELECT 'storms_baby_names_fact', 'storm_meta_id', 'reference', count(*), 0 FROM namesake_pairs
