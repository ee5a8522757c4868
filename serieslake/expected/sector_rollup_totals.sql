-- Quarterly totals rolled up the sector hierarchy.
WITH RECURSIVE sector_rows AS (
  SELECT trim(sector_code, ' ') AS code, trim(sector_text, ' ') AS name,
         TRY_CAST(trim(display_level, ' ') AS INTEGER) AS lvl, TRY_CAST(trim(sort_sequence, ' ') AS INTEGER) AS seq
  FROM sector_codes
),
links AS (
  SELECT r.*, (SELECT max(p.seq) FROM sector_rows p WHERE p.seq < r.seq AND p.lvl = r.lvl - 1) AS parent_seq
  FROM sector_rows r
),
walk(seq, cur, path, depth) AS (
  SELECT seq, parent_seq, code, 0 FROM links
  UNION ALL
  SELECT w.seq, l.parent_seq, l.code || '/' || w.path, w.depth + 1
  FROM walk w JOIN links l ON l.seq = w.cur
),
paths AS (
  SELECT l.code, w.path FROM links l JOIN (SELECT * FROM walk WHERE cur IS NULL) w ON w.seq = l.seq
),
pairs AS (SELECT DISTINCT unnest(string_split(path, '/')) AS ancestor_code, code FROM paths),
clean_obs AS (
  SELECT * FROM (
    SELECT
      trim(nullif(series_id, ''), ' ') AS series_id,
      CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS year,
      trim(nullif(period, ''), ' ') AS period,
      CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR trim(value, ' ') = 'NaN'
           THEN TRY_CAST(trim(value, ' ') AS DOUBLE) END AS value,
      trim(nullif(footnote_codes, ''), ' ') AS footnote_codes,
      source_file, landed_at
    FROM observations
  ) WHERE series_id IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
),
clean_ser AS (
  SELECT trim(nullif(series_id, ''), ' ') AS series_id,
         trim(nullif(sector_code, ''), ' ') AS sector_code,
         trim(nullif(measure_code, ''), ' ') AS measure_code,
         trim(nullif(begin_year, ''), ' ') AS begin_year,
         trim(nullif(end_year, ''), ' ') AS end_year
  FROM series_catalog WHERE nullif(series_id, '') IS NOT NULL
),
totals AS (
  SELECT series_id, year, sum(value) AS total_value, count(*) AS n_rows
  FROM clean_obs WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
  GROUP BY series_id, year
),
sector_totals AS (
  SELECT s.sector_code, t.year, sum(t.total_value) AS total_value, count(DISTINCT t.series_id) AS n_series
  FROM totals t JOIN (SELECT DISTINCT series_id, sector_code FROM clean_ser) s ON t.series_id = s.series_id
  GROUP BY s.sector_code, t.year
)
SELECT p.ancestor_code AS sector_code, t.year, sum(t.total_value) AS rollup_total, count(DISTINCT p.code) AS n_codes
FROM pairs p JOIN sector_totals t ON t.sector_code = p.code
GROUP BY p.ancestor_code, t.year
