-- uses: yearly_births
WITH runs AS (
    SELECT *, birth_year - row_number() OVER (PARTITION BY birth_name ORDER BY birth_year) AS run
    FROM yearly_births),
years AS (
    SELECT birth_name, min(birth_year) AS first_year, max(birth_year) AS last_year,
           first(birth_year ORDER BY births DESC, birth_year) AS peak_year,
           max(births) AS peak_births, sum(births)::BIGINT AS births,
           max(run_length)::INT AS longest_run
    FROM (SELECT *, count(*) OVER (PARTITION BY birth_name, run) AS run_length FROM runs)
    GROUP BY birth_name),
spread AS (
    SELECT birth_name, count(DISTINCT birth_state_code) AS state_count,
           sum(if(gender = 'F', births, 0)) / sum(births) AS female_share
    FROM name_counts
    GROUP BY birth_name)
SELECT * FROM years JOIN spread USING (birth_name)
