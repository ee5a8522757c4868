-- Per sector the year with the greatest summed totals.
WITH clean_obs AS (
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
SELECT sector_code, year, total_value FROM (
  SELECT *, row_number() OVER (PARTITION BY sector_code ORDER BY total_value DESC, year ASC) AS rn FROM sector_totals
) WHERE rn = 1
