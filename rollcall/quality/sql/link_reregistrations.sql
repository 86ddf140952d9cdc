WITH RECURSIVE names AS (
    SELECT DISTINCT niu, regexp_replace(upper(strip_accents(raison_sociale)), '[^A-Z0-9]', '', 'g') AS name FROM valid
), links AS (
    SELECT DISTINCT a.niu, b.niu AS other FROM names a JOIN names b USING (name) WHERE name != ''
), groups(niu, group_niu) USING KEY (niu) AS (
    SELECT DISTINCT niu, niu FROM names
    UNION ALL
    SELECT other, min(g.group_niu) FROM groups g JOIN links USING (niu) JOIN recurring.groups known ON known.niu = other
    WHERE g.group_niu < known.group_niu GROUP BY other
)
SELECT niu, group_niu, count(*) OVER (PARTITION BY group_niu) AS group_size FROM groups
