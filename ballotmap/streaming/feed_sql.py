"""Reference SQL (DuckDB dialect) for the feed jobs' final state, used to test the streaming jobs.

Each constant is a full query over the raw ``count_reports`` table (and
``voting_results`` where named) registered as views under their own names. A
stream that has consumed the whole feed must hold exactly what these batch
queries return. Timestamps are returned as plain UTC timestamps, whatever
the connection's time zone.
"""

from ballotmap.plans.results_sql import _pct

# a report is usable for tallies when its votes are present and not negative
_VALID = "votes IS NOT NULL AND votes >= 0"

# the current count of each (place, candidate): highest revision, then later arrival, then larger report id
_CURRENT = f"""
SELECT voting_place_id, candidate, affiliation, ed_name, revision, votes, report_id,
       timezone('UTC', received_at) AS received_at
FROM (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY voting_place_id, candidate
           ORDER BY revision DESC NULLS LAST, received_at DESC, report_id DESC) AS rn
  FROM count_reports WHERE {_VALID})
WHERE rn = 1
"""

TALLY_UPSERT_SQL = _CURRENT

LIVE_DISTRICT_TALLIES_SQL = f"""
SELECT ed_name, candidate, affiliation, CAST(SUM(votes) AS BIGINT) AS votes,
       CAST(COUNT(DISTINCT voting_place_id) AS BIGINT) AS places_reported
FROM ({_CURRENT})
GROUP BY ed_name, candidate, affiliation
"""

LIVE_LEADERS_SQL = f"""
WITH t AS ({LIVE_DISTRICT_TALLIES_SQL}),
ranked AS (
  SELECT *, MAX(votes) OVER (PARTITION BY ed_name) AS top, COUNT(*) OVER (PARTITION BY ed_name) AS n,
         ROW_NUMBER() OVER (PARTITION BY ed_name ORDER BY votes DESC) AS rn
  FROM t),
second AS (SELECT ed_name, votes AS second_votes FROM ranked WHERE rn = 2)
SELECT r.ed_name, r.candidate, r.affiliation, r.votes,
       CAST(CASE WHEN r.n = 1 THEN NULL ELSE r.votes - s.second_votes END AS BIGINT) AS lead
FROM ranked r LEFT JOIN second s ON r.ed_name = s.ed_name
WHERE r.votes = r.top
"""

LIVE_SEAT_PROJECTION_SQL = f"""
SELECT affiliation, CAST(COUNT(*) AS BIGINT) AS seats_leading,
       CAST(SUM(CASE WHEN lead = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tied
FROM ({LIVE_LEADERS_SQL})
GROUP BY affiliation
"""

RESTARTABLE_REPORT_INGEST_SQL = """
SELECT DISTINCT report_id, event_name, ed_name, voting_place_id, candidate, affiliation, revision, votes,
       source_channel, timezone('UTC', reported_at) AS reported_at, timezone('UTC', received_at) AS received_at
FROM count_reports
"""

BAD_REPORT_QUARANTINE_SQL = """
SELECT DISTINCT report_id, voting_place_id, candidate, votes, revision, reason
FROM (
  SELECT *, CASE
      WHEN votes IS NULL THEN 'missing_votes'
      WHEN votes < 0 THEN 'negative_votes'
      WHEN revision IS NULL OR revision < 1 THEN 'bad_revision'
      WHEN received_at < reported_at THEN 'received_before_counted'
    END AS reason
  FROM count_reports)
WHERE reason IS NOT NULL
"""

LATE_REPORT_AUDIT_SQL = """
SELECT DISTINCT report_id, ed_name, voting_place_id, candidate, revision,
       timezone('UTC', reported_at) AS reported_at, timezone('UTC', received_at) AS received_at,
       (epoch_us(received_at) - epoch_us(reported_at)) // 1000000 AS delay_s
FROM count_reports
WHERE epoch_us(received_at) - epoch_us(reported_at) > 3600000000
"""

REPORT_ARRIVAL_WINDOWS_SQL = """
SELECT make_timestamp(epoch_us(received_at) // 900000000 * 900000000) AS window_start, source_channel,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT report_id) AS BIGINT) AS reports,
       CAST(SUM(CASE WHEN votes IS NULL OR votes < 0 THEN 1 ELSE 0 END) AS BIGINT) AS invalid
FROM count_reports
GROUP BY 1, source_channel
"""

REVISION_CORRECTIONS_SQL = f"""
WITH v AS (SELECT * FROM count_reports WHERE {_VALID}),
ordered AS (
  SELECT voting_place_id, candidate, votes,
         ROW_NUMBER() OVER (PARTITION BY voting_place_id, candidate
                            ORDER BY revision ASC NULLS LAST, received_at DESC, report_id DESC) AS first_rn,
         ROW_NUMBER() OVER (PARTITION BY voting_place_id, candidate
                            ORDER BY revision DESC NULLS LAST, received_at DESC, report_id DESC) AS current_rn
  FROM v),
ends AS (
  SELECT voting_place_id, candidate,
         MAX(CASE WHEN first_rn = 1 THEN votes END) AS first_votes,
         MAX(CASE WHEN current_rn = 1 THEN votes END) AS current_votes
  FROM ordered GROUP BY voting_place_id, candidate),
revs AS (
  SELECT voting_place_id, candidate, CAST(COUNT(DISTINCT revision) AS BIGINT) AS revisions
  FROM v GROUP BY voting_place_id, candidate)
SELECT e.voting_place_id, e.candidate, e.first_votes, e.current_votes,
       e.current_votes - e.first_votes AS change, r.revisions
FROM ends e JOIN revs r ON e.voting_place_id = r.voting_place_id AND e.candidate = r.candidate
WHERE e.first_votes <> e.current_votes
"""

# hour ends run over the whole feed's arrival span; a place counts once its first valid report has arrived
REPORTING_PROGRESS_SQL = f"""
WITH first AS (
  SELECT ed_name, voting_place_id, MIN(timezone('UTC', received_at)) AS t
  FROM count_reports WHERE {_VALID} GROUP BY ed_name, voting_place_id),
span AS (SELECT MIN(timezone('UTC', received_at)) AS lo, MAX(timezone('UTC', received_at)) AS hi FROM count_reports),
hours AS (
  SELECT UNNEST(generate_series(
           date_trunc('hour', lo) + INTERVAL 1 HOUR,
           CASE WHEN date_trunc('hour', hi) = hi THEN hi ELSE date_trunc('hour', hi) + INTERVAL 1 HOUR END,
           INTERVAL 1 HOUR)) AS hour_end
  FROM span),
totals AS (SELECT ed_name, COUNT(*) AS places_total FROM first GROUP BY ed_name),
counted AS (
  SELECT t.ed_name, h.hour_end, t.places_total,
         (SELECT COUNT(*) FROM first f WHERE f.ed_name = t.ed_name AND f.t < h.hour_end) AS places_reported
  FROM totals t CROSS JOIN hours h)
SELECT ed_name, CAST(hour_end AS TIMESTAMP) AS hour_end, CAST(places_reported AS BIGINT) AS places_reported,
       CAST(places_total AS BIGINT) AS places_total, {_pct('places_reported', 'places_total', 1, 4)} AS pct
FROM counted
"""

FEED_RECONCILIATION_SQL = f"""
WITH feed AS (
  SELECT upper(trim(ed_name)) AS district_key, candidate, CAST(SUM(votes) AS BIGINT) AS feed_votes
  FROM ({LIVE_DISTRICT_TALLIES_SQL}) GROUP BY 1, candidate),
official AS (
  SELECT upper(trim(ed_name)) AS district_key, candidate, CAST(SUM(votes_considered) AS BIGINT) AS official_votes
  FROM voting_results
  WHERE event_name = '2031 General Election' AND vote_category = 'Valid' AND candidate IS NOT NULL
  GROUP BY 1, candidate)
SELECT COALESCE(f.district_key, o.district_key) AS district_key, COALESCE(f.candidate, o.candidate) AS candidate,
       f.feed_votes, o.official_votes, o.official_votes - f.feed_votes AS difference
FROM feed f FULL OUTER JOIN official o ON f.district_key = o.district_key AND f.candidate = o.candidate
"""

SILENT_PLACE_ALARM_SQL = """
WITH heard AS (
    SELECT DISTINCT voting_place_id, received_at::TIMESTAMP AS received_at FROM count_reports
), gaps AS (
    SELECT *, lead(received_at) OVER (PARTITION BY voting_place_id ORDER BY received_at) AS resumed_at FROM heard
)
SELECT voting_place_id, received_at AS last_received_at, received_at + INTERVAL 1 HOUR AS alarm_at, resumed_at
FROM gaps
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM heard)) > received_at + INTERVAL 1 HOUR
"""

CHANNEL_CONFLICTS_SQL = """
WITH valid AS (
    SELECT DISTINCT ON (report_id) * FROM count_reports WHERE votes >= 0
)
SELECT a.report_id AS report_a, b.report_id AS report_b, a.voting_place_id, a.candidate, a.revision,
       a.source_channel AS channel_a, b.source_channel AS channel_b, a.votes AS votes_a, b.votes AS votes_b
FROM valid a JOIN valid b USING (event_name, voting_place_id, candidate, revision)
WHERE a.report_id < b.report_id AND a.source_channel <> b.source_channel AND a.votes <> b.votes
  AND abs(epoch_us(a.received_at) - epoch_us(b.received_at)) <= 3600000000
"""
