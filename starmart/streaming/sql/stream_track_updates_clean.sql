-- uses: usable_updates
SELECT * FROM usable_updates
