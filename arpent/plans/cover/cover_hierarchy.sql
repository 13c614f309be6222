-- Totals at every level of the cover codes.
WITH paths AS (
    SELECT area, if(regexp_full_match(cs24, 'CS[0-9]+(\.[0-9]+)*'), string_split(cs24, '.'), ['other']) AS levels
    FROM land_cover
),
steps AS (
    SELECT *, unnest(range(len(levels) + 1))::INTEGER AS depth FROM paths
),
nodes AS (
    SELECT
        if(depth = 0, 'all', array_to_string(levels[1:depth], '.')) AS node,
        CASE WHEN depth = 1 THEN 'all' WHEN depth > 1 THEN array_to_string(levels[1:depth - 1], '.') END AS parent_node,
        depth,
        count(*) AS n_polygones,
        coalesce(sum(area), 0) / 10000 AS surface_ha
    FROM steps
    GROUP BY ALL
)
SELECT child.*, child.surface_ha / nullif(parent.surface_ha, 0) AS part_of_parent
FROM nodes child
LEFT JOIN nodes parent ON child.parent_node = parent.node
