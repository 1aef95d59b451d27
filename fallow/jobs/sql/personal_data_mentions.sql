WITH words AS (
    SELECT source_table, id, column_name, unnest(regexp_split_to_array(body, '[^A-Za-z0-9._+@-]')) AS word
    FROM linked_record UNPIVOT (body FOR column_name IN (message, notes))
)
SELECT source_table, words.id, column_name, a.id AS user_id, count(*) AS mentions
FROM words JOIN actor_usr a ON lower(trim(a.email, ' ')) = lower(rtrim(word, '.'))
WHERE a.id IN (FROM targets) AND contains(a.email, '@') AND strlen(a.email) = length(a.email)
GROUP BY ALL
