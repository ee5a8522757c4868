-- Observation rows read back from the landed files; empty cells are null.
SELECT nullif(series_id, '') AS series_id, nullif(year, '') AS year, nullif(period, '') AS period,
       nullif(value, '') AS value, nullif(footnote_codes, '') AS footnote_codes,
       source_file, landed_at
FROM observations
