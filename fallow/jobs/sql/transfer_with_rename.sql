WITH objects AS (
    SELECT table_name, id, owner, name FROM dependent_rows WHERE table_name IN (FROM named_tables)
), moving AS (
    SELECT table_name, id, name || ' (' || owner || ')' AS base,
           row_number() OVER (PARTITION BY table_name, owner, name ORDER BY id) AS turn
    FROM objects WHERE owner IN (FROM targets)
), proposals AS (
    SELECT *, base || repeat(' ', unnest(range(turn + (
               SELECT count(*) FROM objects o
               WHERE o.table_name = m.table_name AND o.owner = 1 AND rtrim(o.name, ' ') = m.base)))) AS name
    FROM moving m WHERE base IS NOT NULL
)
SELECT * FROM objects ANTI JOIN targets ON owner = user_id
UNION ALL
SELECT table_name, id, 1, NULL FROM moving WHERE base IS NULL
UNION ALL
SELECT table_name, id, 1, name
FROM proposals ANTI JOIN (FROM objects WHERE owner = 1) USING (table_name, name)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY length(name)) = turn
