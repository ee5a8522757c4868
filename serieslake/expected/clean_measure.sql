-- Measure code to label, trimmed, every row kept.
SELECT trim(measure_code, ' ') AS measure_code, trim(measure_text, ' ') AS measure_text FROM measure_codes
