-- Raw observation rows occurring more than once.
WITH o AS (SELECT * FROM observations)
SELECT series_id, year, period, value, footnote_codes, source_file, landed_at, count(*) AS copies
FROM o GROUP BY ALL HAVING count(*) > 1
