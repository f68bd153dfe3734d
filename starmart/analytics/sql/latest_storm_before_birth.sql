-- uses: storm_summary, yearly_births
SELECT birth_name, birth_year, births, storm_id, peak_category, birth_year - season AS years_since
FROM yearly_births LEFT JOIN storm_summary ON storm_name = birth_name AND season <= birth_year
QUALIFY 1 = row_number() OVER (
    PARTITION BY birth_name, birth_year ORDER BY season DESC, peak_category DESC, storm_id)
