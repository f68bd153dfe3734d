-- uses: classified_updates
SELECT * FROM classified_updates
QUALIFY 1 = row_number() OVER (
    PARTITION BY storm_id, observed_at ORDER BY issued_at DESC, update_id DESC)
