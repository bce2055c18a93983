-- session_user_linking: users reachable from each session through shared sessions and users
, edges AS (
  SELECT DISTINCT session_id, user_id FROM reconciled
  WHERE is_matched AND session_id IS NOT NULL AND user_id IS NOT NULL
),
reach AS (SELECT * FROM (WITH RECURSIVE r(s, u) AS (
    SELECT session_id, user_id FROM edges
    UNION
    SELECT r.s, e2.user_id FROM r JOIN edges e1 ON e1.user_id = r.u JOIN edges e2 ON e2.session_id = e1.session_id
  ) SELECT * FROM r)
),
per_session AS (SELECT s AS session_id, min(u) AS cluster_id, count(DISTINCT u) AS cluster_users FROM reach GROUP BY s)
SELECT session_id, cluster_id, cluster_users, count(*) OVER (PARTITION BY cluster_id) AS cluster_sessions FROM per_session
