-- Every vertex of every distinct readable roof outline or ZIP area, with the vertex that follows it on its path.
WITH skeletons AS MATERIALIZED (
    SELECT row_number() OVER () AS outline_id, wkt, regexp_extract(upper(wkt), '[A-Z]+') AS kind,
           regexp_replace(regexp_replace(upper(wkt),
               '[-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)?\s+[-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)?', 'v', 'g'),
               '^\s+|\s*([(),])\s*', '\1', 'g') AS skeleton
    FROM (SELECT the_geom_4326 AS wkt FROM rooftop_planes UNION SELECT the_geom_4326 FROM zip_boundaries)
), paths AS (
    SELECT outline_id, kind, unnest(found) AS path, unnest(range(len(found))) AS path_id
    FROM (SELECT *, regexp_extract_all(wkt, '\([(\s]*[^()\s][^()]*') AS found FROM skeletons)
    WHERE regexp_full_match(skeleton, 'POINT\(v\)|MULTIPOINT\((v|\(v\))(,v|,\(v\))*\)|LINESTRING\(v(,v)+\)')
       OR regexp_full_match(regexp_replace(skeleton, '\(v(,v)+\)', 'l', 'g'), 'MULTILINESTRING\(l(,l)*\)')
       OR regexp_full_match(
              regexp_replace(regexp_replace(skeleton, '\(v(,v){3,}\)', 'r', 'g'), '\(r(,r)*\)', 'p', 'g'),
              'POLYGONp|MULTIPOLYGON\(p(,p)*\)')
), numbers AS (
    SELECT outline_id, kind, path_id, path LIKE '(%(%' AS is_shell,
           regexp_extract_all(path, '[^(,\s]+')::DOUBLE[] AS xy
    FROM paths
), vertices AS (
    SELECT * EXCLUDE (xy), xy[1] AS x0, xy[2] AS y0, xy[1] = xy[-2] AND xy[2] = xy[-1] AS is_closed,
           unnest(xy[1:-1:2]) AS x, unnest(xy[2:-1:2]) AS y,
           unnest(xy[3:-1:2]) AS next_x, unnest(xy[4:-1:2]) AS next_y
    FROM numbers
)
SELECT v.*, wkt
FROM vertices v JOIN skeletons USING (outline_id)
WHERE outline_id NOT IN (
    SELECT outline_id FROM vertices
    WHERE NOT (isfinite(x) AND isfinite(y)) OR (kind LIKE '%POLYGON' AND NOT is_closed)
)
