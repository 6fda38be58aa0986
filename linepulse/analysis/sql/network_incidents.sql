WITH RECURSIVE episodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY started_at, line_id) AS episode
    FROM ${line_disruption_episodes}
    WHERE line_id <> ''
), links AS MATERIALIZED (
    SELECT a.episode, b.episode AS linked
    FROM ${lines_that_meet}
    JOIN episodes AS a ON a.line_id = line_a
    JOIN episodes AS b ON b.line_id = line_b AND b.started_at <= a.last_seen_at AND a.started_at <= b.last_seen_at
), reached (episode, origin) AS (
    SELECT episode, episode FROM episodes
    UNION
    SELECT linked, origin FROM reached JOIN links USING (episode) WHERE origin < linked
)
SELECT
    member.line_id, member.started_at,
    earliest.line_id AS origin_line,
    earliest.started_at AS origin_at,
    count(*) OVER incident AS incident_episodes,
    count(DISTINCT member.line_id) OVER incident AS incident_lines
FROM (SELECT episode, min(origin) AS origin FROM reached GROUP BY ALL)
JOIN episodes AS member USING (episode)
JOIN episodes AS earliest ON earliest.episode = origin
WINDOW incident AS (PARTITION BY origin)
