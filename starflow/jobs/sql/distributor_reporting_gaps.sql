-- uses: consolidate_feeds
WITH reports AS (SELECT DISTINCT distributor, delivered_on FROM consolidate_feeds),
days AS (SELECT DISTINCT delivered_on AS day FROM reports),
silences AS (
  SELECT distributor, day, max(delivered_on) AS last_report
  FROM reports JOIN days ON delivered_on <= day
  WHERE distributor IS NOT NULL
  GROUP BY ALL
  HAVING last_report < day
)
SELECT distributor, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missed_deliveries,
       max(day) = (SELECT max(day) FROM days) AS is_open
FROM silences
GROUP BY distributor, last_report
