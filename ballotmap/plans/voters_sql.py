"""Reference SQL (DuckDB dialect) for the voter analyses, used to test the Spark jobs.

Every point is tested against every segment, and every block or place is
compared with all candidates of its district.
"""

from ballotmap.plans.assignment_sql import SEGMENTS_CTE
from ballotmap.plans.results_sql import CANDIDATE_TOTALS_SQL

INSIDE_CTE = SEGMENTS_CTE + """,
blocks AS (SELECT DISTINCT ON (block_id) * FROM address_blocks),
pts AS (
  SELECT 'block' AS kind, block_id AS id, geometry.x AS x, geometry.y AS y FROM blocks
  UNION SELECT 'place', voting_place_id, geometry.x, geometry.y FROM voting_places),
inside AS (
  SELECT p.kind, p.id, p.x, p.y, s.feature_id, s.ed_name
  FROM pts p CROSS JOIN segs s
  WHERE s.layer = 'new' AND p.x IS NOT NULL AND p.y IS NOT NULL
  GROUP BY ALL
  HAVING COUNT(*) FILTER ((s.y1 > p.y) <> (s.y2 > p.y) AND s.x1 + (p.y - s.y1) * (s.x2 - s.x1) / (s.y2 - s.y1) > p.x) % 2 = 1
     AND COUNT(*) FILTER ((s.x2 - s.x1) * (p.y - s.y1) = (s.y2 - s.y1) * (p.x - s.x1)
                          AND p.x BETWEEN LEAST(s.x1, s.x2) AND GREATEST(s.x1, s.x2)
                          AND p.y BETWEEN LEAST(s.y1, s.y2) AND GREATEST(s.y1, s.y2)) = 0)
"""

PLACE_WALK_DISTANCE_SQL = """
WITH p AS (
  SELECT DISTINCT ON (voting_place_id) voting_place_id, ed_name, UPPER(TRIM(ed_name)) AS k, geometry.x AS x, geometry.y AS y
  FROM voting_places),
pairs AS (
  SELECT a.voting_place_id, b.voting_place_id AS other, SQRT((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS d
  FROM p a JOIN p b ON a.k = b.k AND a.voting_place_id <> b.voting_place_id
  WHERE a.x + a.y + b.x + b.y IS NOT NULL),
best AS (SELECT * FROM pairs QUALIFY ROW_NUMBER() OVER (PARTITION BY voting_place_id ORDER BY d, other) = 1)
SELECT p.voting_place_id, p.ed_name, best.other AS nearest_place_id, best.d AS distance_m
FROM p LEFT JOIN best USING (voting_place_id)
"""

VOTER_PLACE_ALLOCATION_SQL = "WITH " + INSIDE_CTE + """,
best AS (
  SELECT b.id AS block_id, p.id AS voting_place_id, SQRT((b.x - p.x) ** 2 + (b.y - p.y) ** 2) AS distance_m
  FROM inside b JOIN inside p ON b.kind = 'block' AND p.kind = 'place' AND b.feature_id = p.feature_id
  QUALIFY ROW_NUMBER() OVER (PARTITION BY b.id ORDER BY distance_m, p.id) = 1)
SELECT block_id, registered_voters, voting_place_id, distance_m FROM blocks LEFT JOIN best USING (block_id)
"""

VOTER_ASSIGNMENT_AUDIT_SQL = "WITH " + INSIDE_CTE + """,
stands AS (
  SELECT b.block_id, i.feature_id, UPPER(TRIM(b.registered_ed)) AS r, UPPER(TRIM(i.ed_name)) AS k, COALESCE(b.registered_voters, 0) AS n
  FROM blocks b JOIN inside i ON i.kind = 'block' AND i.id = b.block_id),
living AS (SELECT feature_id, SUM(n) AS voters, SUM(n) FILTER (r <> k) AS elsewhere FROM stands GROUP BY 1),
moved AS (SELECT block_id, r, n FROM stands GROUP BY ALL HAVING BOOL_AND(r <> k)),
wrongly AS (SELECT r, SUM(n) AS wrongly FROM moved GROUP BY 1),
totals AS (""" + CANDIDATE_TOTALS_SQL.strip().rstrip(";") + """),
votes AS (SELECT UPPER(TRIM(ed_name)) AS k, candidate, affiliation, COALESCE(SUM(votes), 0) AS v FROM totals GROUP BY ALL),
margins AS (SELECT k, LIST(v ORDER BY v DESC) AS l FROM votes GROUP BY 1),
out AS (
  SELECT d.feature_id, d.ed_name, CAST(COALESCE(voters, 0) AS BIGINT) AS voters, CAST(COALESCE(elsewhere, 0) AS BIGINT) AS registered_elsewhere,
         CAST(COALESCE(wrongly, 0) AS BIGINT) AS registered_wrongly, CAST(l[1] - l[2] AS BIGINT) AS margin
  FROM districts_new d LEFT JOIN living USING (feature_id)
  LEFT JOIN wrongly ON wrongly.r = UPPER(TRIM(d.ed_name)) LEFT JOIN margins ON margins.k = UPPER(TRIM(d.ed_name)))
SELECT *, registered_elsewhere + registered_wrongly >= margin AS at_risk FROM out
"""
