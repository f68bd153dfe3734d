-- uses: one_edit_apart
WITH RECURSIVE babies AS (
    SELECT birth_name, sum(births) AS births FROM name_counts GROUP BY birth_name),
reach(origin, member) AS (
    SELECT birth_name, birth_name FROM babies
    UNION
    SELECT origin, name_b
    FROM reach JOIN one_edit_apart ON name_a = member JOIN babies ON birth_name = name_b)
SELECT origin AS birth_name, first(member ORDER BY births DESC, member) AS main_name,
       count(*) AS group_size, sum(births)::BIGINT AS group_births
FROM reach JOIN babies ON babies.birth_name = member
GROUP BY origin
