-- uses: storm_summary, yearly_births
-- Soundex digits by letter: 0 for vowels and y, which separate, and a dash for h and w.
WITH spelled AS (
    SELECT given_name,
           translate(given_name, 'abcdefghijklmnopqrstuvwxyz', '0123012-02245501262301-202')
               AS digits
    FROM (SELECT storm_name FROM storm_summary
          UNION SELECT birth_name FROM yearly_births) AS names(given_name)
    WHERE regexp_full_match(given_name, '[a-z]+')),
squeezed AS (
    SELECT given_name,
           regexp_replace(digits[1] || replace(digits[2:], '-', ''),
                          '(1)+|(2)+|(3)+|(4)+|(5)+|(6)+', '\1\2\3\4\5\6', 'g') AS digits
    FROM spelled),
coded AS (
    SELECT given_name,
           upper(given_name[1]) || (replace(digits[2:], '0', '') || '000')[1:3] AS sound_code
    FROM squeezed),
babies AS (FROM yearly_births JOIN coded ON given_name = birth_name)
SELECT storm_id, storm_name, coded.sound_code, count(DISTINCT birth_name) AS alike_names,
       sum(if(season - birth_year BETWEEN 1 AND 3, births, 0))::BIGINT AS alike_before,
       sum(if(birth_year - season BETWEEN 1 AND 3, births, 0))::BIGINT AS alike_after
FROM storm_summary
JOIN coded ON coded.given_name = storm_name
LEFT JOIN babies ON babies.sound_code = coded.sound_code AND birth_name <> storm_name
GROUP BY 1, 2, 3
