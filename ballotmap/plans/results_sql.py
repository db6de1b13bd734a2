"""Reference SQL (DuckDB dialect) for the results analyses, used to test the Spark jobs.

Each constant is a full query over the raw tables registered as views under
their own names; percentages use integer arithmetic so both engines round alike.
"""

CANDIDATE_TOTALS_SQL = """
WITH t AS (
  SELECT ed_name, candidate, affiliation, CAST(SUM(votes_considered) AS BIGINT) AS votes
  FROM voting_results
  WHERE event_name = '2031 General Election' AND vote_category = 'Valid' AND candidate IS NOT NULL
  GROUP BY ed_name, candidate, affiliation)
SELECT ed_name, candidate, affiliation, votes,
       CAST(RANK() OVER (PARTITION BY ed_name ORDER BY votes DESC NULLS FIRST) AS BIGINT) AS place_in_district
FROM t
"""

_RANKED = """
WITH t AS (""" + CANDIDATE_TOTALS_SQL + """),
ranked AS (
  SELECT *, LEAD(votes) OVER (PARTITION BY ed_name ORDER BY place_in_district, candidate, affiliation NULLS LAST) AS runner_up,
         SUM(votes) OVER (PARTITION BY ed_name) AS district_total
  FROM t)
"""


def _pct(num: str, den: str, scale: int, precision: int) -> str:
    """Exact half-away-from-zero percentage of non-negative integers."""
    f = 2 * 100 * 10**scale
    return (
        f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(CAST(((CAST({num} AS HUGEINT) * {f} + ({den})) // (2 * ({den}))) AS DECIMAL(38,0)) / {10**scale} AS DECIMAL({precision},{scale})) END"
    )


CLOSEST_RACES_SQL = _RANKED + f"""
SELECT ed_name, affiliation AS winning_party, votes AS winner_votes, votes - runner_up AS margin,
       {_pct('votes - runner_up', 'district_total', 2, 7)} AS margin_pct
FROM ranked WHERE place_in_district = 1
ORDER BY margin ASC NULLS LAST, ed_name, candidate LIMIT 10
"""

PARTY_SEATS_SQL = """
WITH t AS (""" + CANDIDATE_TOTALS_SQL + """),
p AS (SELECT affiliation, CAST(SUM(CASE WHEN place_in_district = 1 THEN 1 ELSE 0 END) AS BIGINT) AS seats,
             CAST(SUM(votes) AS BIGINT) AS total_votes
      FROM t GROUP BY affiliation HAVING SUM(votes) > 10000)
SELECT affiliation, seats, total_votes, """ + _pct("total_votes", "(SELECT SUM(total_votes) FROM p)", 1, 4) + """ AS vote_share_pct
FROM p ORDER BY seats DESC, total_votes DESC
"""

VOTING_CHANNEL_MIX_SQL = """
WITH g AS (
  SELECT ed_name, CAST(SUM(votes_considered) AS BIGINT) AS valid_votes,
         SUM(CASE WHEN voting_opportunity ILIKE '%advance%' THEN votes_considered ELSE 0 END) AS adv,
         SUM(CASE WHEN voting_opportunity ILIKE '%mail%' THEN votes_considered ELSE 0 END) AS mail
  FROM voting_results WHERE event_name = '2031 General Election' AND vote_category = 'Valid'
  GROUP BY ed_name)
SELECT ed_name, valid_votes, """ + _pct("adv", "valid_votes", 1, 4) + " AS pct_advance, " + _pct("mail", "valid_votes", 1, 4) + """ AS pct_mail
FROM g ORDER BY pct_advance DESC NULLS LAST, ed_name LIMIT 15
"""

REJECTED_BALLOT_RATES_SQL = """
WITH g AS (
  SELECT UPPER(TRIM(ed_name)) AS district_key,
         CAST(COALESCE(SUM(CASE WHEN vote_category = 'Valid' THEN votes_considered END), 0) AS BIGINT) AS valid,
         CAST(COALESCE(SUM(CASE WHEN vote_category = 'Rejected' THEN votes_considered END), 0) AS BIGINT) AS rejected
  FROM voting_results WHERE event_name = '2031 General Election' GROUP BY 1)
SELECT district_key, valid, rejected, """ + _pct("rejected", "valid + rejected", 2, 5) + """ AS rejected_pct FROM g
"""

CANDIDATE_VOTE_SHARES_SQL = """
WITH t AS (""" + CANDIDATE_TOTALS_SQL + """),
s AS (SELECT *, SUM(votes) OVER (PARTITION BY ed_name) AS district_total FROM t)
SELECT ed_name, candidate, affiliation, votes, """ + _pct("votes", "district_total", 2, 5) + """ AS share_pct FROM s
"""

PARTY_VOTE_BY_CHANNEL_SQL = """
WITH g AS (
  SELECT affiliation,
         CASE WHEN voting_opportunity ILIKE '%advance%' THEN 'advance'
              WHEN voting_opportunity ILIKE '%mail%' THEN 'mail' ELSE 'other' END AS channel,
         CAST(SUM(votes_considered) AS BIGINT) AS votes
  FROM voting_results
  WHERE event_name = '2031 General Election' AND vote_category = 'Valid' AND candidate IS NOT NULL
  GROUP BY 1, 2),
s AS (SELECT *, SUM(votes) OVER (PARTITION BY affiliation) AS party_total FROM g)
SELECT affiliation, channel, votes, """ + _pct("votes", "party_total", 1, 4) + """ AS pct_of_party FROM s
"""

UNMATCHED_RESULT_DISTRICTS_SQL = """
SELECT ed_name, COUNT(*) AS rows, CAST(SUM(votes_considered) AS BIGINT) AS votes
FROM voting_results r
WHERE event_name = '2031 General Election'
  AND NOT EXISTS (SELECT 1 FROM districts_new d WHERE UPPER(TRIM(d.ed_name)) = UPPER(TRIM(r.ed_name)))
GROUP BY ed_name
"""

EVENT_COUNTS_SQL = """
SELECT event_year, event_name, COUNT(*) AS count FROM voting_results GROUP BY 1, 2 ORDER BY event_year
"""

LAYER_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM districts_new) AS districts_2024,
       (SELECT COUNT(*) FROM districts_old) AS districts_2017,
       (SELECT COUNT(*) FROM voting_places) AS voting_places
"""

RESULT_NAME_CROSSWALK_SQL = """
WITH n AS (SELECT event_name, ed_name, UPPER(TRIM(ed_name)) AS name_key, COUNT(*) AS rows
           FROM voting_results GROUP BY 1, 2),
o AS (SELECT UPPER(TRIM(ed_name)) AS k, LIST(feature_id ORDER BY feature_id) AS ids FROM districts_old GROUP BY 1),
w AS (SELECT UPPER(TRIM(ed_name)) AS k, LIST(feature_id ORDER BY feature_id) AS ids FROM districts_new GROUP BY 1)
SELECT n.event_name, n.ed_name, n.name_key, n.rows,
       COALESCE(o.ids, CAST([] AS BIGINT[])) AS old_feature_ids, COALESCE(w.ids, CAST([] AS BIGINT[])) AS new_feature_ids
FROM n LEFT JOIN o ON o.k = n.name_key LEFT JOIN w ON w.k = n.name_key
"""

VOTES_BY_PLACE_SQL = """
SELECT address_standard_id,
       CASE WHEN voting_opportunity ILIKE '%advance%' THEN 'advance'
            WHEN voting_opportunity ILIKE '%mail%' THEN 'mail' ELSE 'other' END AS channel,
       CAST(COALESCE(SUM(CASE WHEN vote_category = 'Valid' THEN votes_considered END), 0) AS BIGINT) AS valid,
       CAST(COALESCE(SUM(CASE WHEN vote_category = 'Rejected' THEN votes_considered END), 0) AS BIGINT) AS rejected,
       COUNT(DISTINCT voting_location) AS locations
FROM voting_results
WHERE event_name = '2031 General Election' AND address_standard_id IS NOT NULL
GROUP BY 1, 2
"""

DUPLICATE_RESULT_ROWS_SQL = """
SELECT id, COUNT(*) AS copies FROM voting_results
GROUP BY ALL_COLUMNS_PLACEHOLDER HAVING COUNT(*) >= 2
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "id, event_name, event_year, ed_abbreviation, ed_name, va_code, edva_code, voting_location, address_standard_id, "
    "voting_opportunity, candidate, elected, affiliation, votes_considered, vote_category, combined_indicator, results_reported_under",
)
