"""Reference SQL (DuckDB dialect) for the assignment analyses, used to test the Spark jobs.

It locates points by brute force: every point is tested against every
boundary segment with the crossing-number rule (a point on an edge is
outside), independently of the grid index the Spark jobs use.
"""

SEGMENTS_CTE = """
layers AS (
  SELECT 'old' AS layer, feature_id, ed_name, geometry_json FROM districts_old
  UNION ALL SELECT 'new', feature_id, ed_name, geometry_json FROM districts_new),
polys AS (
  SELECT layer, feature_id, ed_name, [from_json(json_extract(geometry_json, '$.coordinates'), '[[["DOUBLE"]]]')] AS mp
  FROM layers WHERE json_extract_string(geometry_json, '$.type') = 'Polygon'
  UNION ALL
  SELECT layer, feature_id, ed_name, from_json(json_extract(geometry_json, '$.coordinates'), '[[[["DOUBLE"]]]]')
  FROM layers WHERE json_extract_string(geometry_json, '$.type') = 'MultiPolygon'),
parts AS (SELECT layer, feature_id, ed_name, UNNEST(mp) AS part FROM polys),
rings AS (SELECT layer, feature_id, ed_name, UNNEST(part) AS ring FROM parts),
segs AS (
  SELECT layer, feature_id, ed_name, ring[k][1] AS x1, ring[k][2] AS y1, ring[k + 1][1] AS x2, ring[k + 1][2] AS y2
  FROM rings, LATERAL (SELECT UNNEST(range(1, len(ring))) AS k))
"""

LOCATED_CTE = SEGMENTS_CTE + """,
pts AS (SELECT DISTINCT voting_place_id, geometry.x AS x, geometry.y AS y FROM voting_places WHERE geometry IS NOT NULL),
tests AS (
  SELECT p.voting_place_id, s.layer, s.feature_id, s.ed_name,
    SUM(CASE WHEN (s.y1 > p.y) <> (s.y2 > p.y)
              AND s.x1 + (p.y - s.y1) * (s.x2 - s.x1) / (s.y2 - s.y1) > p.x THEN 1 ELSE 0 END) AS crossings,
    MAX(CASE WHEN (s.x2 - s.x1) * (p.y - s.y1) - (s.y2 - s.y1) * (p.x - s.x1) = 0
              AND p.x BETWEEN LEAST(s.x1, s.x2) AND GREATEST(s.x1, s.x2)
              AND p.y BETWEEN LEAST(s.y1, s.y2) AND GREATEST(s.y1, s.y2) THEN 1 ELSE 0 END) AS on_edge
  FROM pts p CROSS JOIN segs s
  GROUP BY 1, 2, 3, 4),
located AS (SELECT voting_place_id, layer, feature_id, ed_name FROM tests WHERE on_edge = 0 AND crossings % 2 = 1),
assign AS (
  SELECT v.voting_place_id, v.street_address, v.locality, v.ed_name AS official_ed_2017,
         o.ed_name AS spatial_ed_2017, n.ed_name AS spatial_ed_2024, v.geometry.x AS x, v.geometry.y AS y
  FROM voting_places v
  LEFT JOIN located o ON o.voting_place_id = v.voting_place_id AND o.layer = 'old'
  LEFT JOIN located n ON n.voting_place_id = v.voting_place_id AND n.layer = 'new')
"""

ASSIGN_PLACES_SQL = "WITH " + LOCATED_CTE + " SELECT * FROM assign"

ASSIGNMENT_MATCH_RATE_SQL = "WITH " + LOCATED_CTE + """,
c AS (SELECT COUNT(*) AS total_places, COUNT(spatial_ed_2017) AS assigned,
             CAST(COALESCE(SUM(CASE WHEN UPPER(TRIM(spatial_ed_2017)) = UPPER(TRIM(official_ed_2017)) THEN 1 ELSE 0 END), 0) AS BIGINT) AS match_official
      FROM assign)
SELECT total_places, assigned, match_official,
       CASE WHEN total_places = 0 THEN NULL ELSE
         CAST(CAST((CAST(match_official AS HUGEINT) * 2000 + total_places) // (2 * total_places) AS DECIMAL(38,0)) / 10 AS DECIMAL(5,1)) END AS pct_match
FROM c
"""

ASSIGNMENT_CONTINUITY_SQL = "WITH " + LOCATED_CTE + """,
g AS (SELECT CASE WHEN UPPER(TRIM(spatial_ed_2017)) = UPPER(TRIM(spatial_ed_2024)) THEN 'Same district name'
                  ELSE 'District changed in redistribution' END AS status, COUNT(*) AS voting_places
      FROM assign WHERE spatial_ed_2017 IS NOT NULL AND spatial_ed_2024 IS NOT NULL GROUP BY 1)
SELECT status, voting_places,
       CAST(CAST((CAST(voting_places AS HUGEINT) * 2000 + (SELECT SUM(voting_places) FROM g)) // (2 * (SELECT SUM(voting_places) FROM g)) AS DECIMAL(38,0)) / 10 AS DECIMAL(5,1)) AS pct
FROM g
"""

PLACES_PER_DISTRICT_SQL = "WITH " + LOCATED_CTE + """
SELECT d.feature_id, d.ed_name AS new_ed,
       COUNT(DISTINCT l.voting_place_id) AS places
FROM districts_new d LEFT JOIN located l ON l.layer = 'new' AND l.feature_id = d.feature_id
GROUP BY 1, 2
"""

UNASSIGNED_PLACES_SQL = "WITH " + LOCATED_CTE + """,
f AS (SELECT voting_place_id, MAX(CASE WHEN layer = 'old' THEN 1 ELSE 0 END) AS in_old,
             MAX(CASE WHEN layer = 'new' THEN 1 ELSE 0 END) AS in_new FROM located GROUP BY 1),
p AS (SELECT DISTINCT voting_place_id, geometry.x AS x, geometry.y AS y FROM voting_places),
r AS (SELECT p.voting_place_id, p.x, p.y,
             CASE WHEN p.x IS NULL THEN 'no_location'
                  WHEN COALESCE(in_old, 0) = 0 AND COALESCE(in_new, 0) = 0 THEN 'outside_both'
                  WHEN COALESCE(in_old, 0) = 0 THEN 'outside_old'
                  WHEN COALESCE(in_new, 0) = 0 THEN 'outside_new' END AS reason
      FROM p LEFT JOIN f USING (voting_place_id))
SELECT voting_place_id, reason, x, y FROM r WHERE reason IS NOT NULL
"""

PLACE_DISTRICT_CHANGES_SQL = "WITH " + LOCATED_CTE + """
SELECT DISTINCT o.voting_place_id, o.ed_name AS old_ed, n.ed_name AS new_ed,
       UPPER(TRIM(o.ed_name)) <> UPPER(TRIM(n.ed_name)) AS changed
FROM located o JOIN located n ON o.voting_place_id = n.voting_place_id AND o.layer = 'old' AND n.layer = 'new'
"""

MISMATCH_RATE_BY_LOCALITY_SQL = "WITH " + LOCATED_CTE + """,
g AS (SELECT UPPER(TRIM(locality)) AS locality_key,
             CAST(SUM(CASE WHEN spatial_ed_2017 IS NOT NULL AND official_ed_2017 IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS located,
             CAST(SUM(CASE WHEN spatial_ed_2017 IS NOT NULL AND official_ed_2017 IS NOT NULL
                       AND UPPER(TRIM(spatial_ed_2017)) <> UPPER(TRIM(official_ed_2017)) THEN 1 ELSE 0 END) AS BIGINT) AS mismatched
      FROM assign GROUP BY 1)
SELECT locality_key, located, mismatched,
       CASE WHEN located = 0 THEN NULL ELSE
         CAST(CAST((CAST(mismatched AS HUGEINT) * 2000 + located) // (2 * located) AS DECIMAL(38,0)) / 10 AS DECIMAL(4,1)) END AS mismatch_pct
FROM g
"""

OFFICIAL_NAME_AUDIT_SQL = """
SELECT v.ed_name AS official_name, UPPER(TRIM(v.ed_name)) AS name_key,
       EXISTS (SELECT 1 FROM districts_old d WHERE d.ed_name = v.ed_name) AS exact,
       EXISTS (SELECT 1 FROM districts_old d WHERE UPPER(TRIM(d.ed_name)) = UPPER(TRIM(v.ed_name))) AS matched,
       COUNT(*) AS places
FROM voting_places v WHERE v.ed_name IS NOT NULL GROUP BY v.ed_name
"""

DISTRICT_AREAS_SQL = "WITH " + SEGMENTS_CTE.replace(
    "parts AS (SELECT layer, feature_id, ed_name, UNNEST(mp) AS part FROM polys),\n"
    "rings AS (SELECT layer, feature_id, ed_name, UNNEST(part) AS ring FROM parts),",
    "parts AS (SELECT layer, feature_id, ed_name, len(mp) AS n_parts, UNNEST(mp) AS part FROM polys),\n"
    "rings AS (SELECT layer, feature_id, ed_name, n_parts, ring, ri FROM parts, "
    "LATERAL (SELECT UNNEST(part) AS ring, UNNEST(range(1, len(part) + 1)) AS ri)),",
).replace(
    "SELECT layer, feature_id, ed_name, ring[k][1] AS x1",
    "SELECT layer, feature_id, ed_name, n_parts, ri, ring, ring[k][1] AS x1",
) + """,
ring_area AS (
  SELECT layer, feature_id, ed_name, n_parts, ri, ring,
         ABS(SUM((x1 - ring[1][1]) * (y2 - ring[1][2]) - (x2 - ring[1][1]) * (y1 - ring[1][2]))) / 2 AS a
  FROM segs GROUP BY ALL)
SELECT layer, feature_id, ed_name, CAST(ANY_VALUE(n_parts) AS INTEGER) AS n_parts,
       SUM(CASE WHEN ri = 1 THEN a ELSE -a END) AS area_m2
FROM ring_area GROUP BY layer, feature_id, ed_name
"""
