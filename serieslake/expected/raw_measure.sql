-- The measure lookup read back as text; empty cells are null.
SELECT nullif(measure_code, '') AS measure_code, nullif(measure_text, '') AS measure_text,
       nullif(display_level, '') AS display_level, nullif(selectable, '') AS selectable,
       nullif(sort_sequence, '') AS sort_sequence
FROM measure_codes
