-- The sector lookup read back as text; empty cells are null.
SELECT nullif(sector_code, '') AS sector_code, nullif(sector_text, '') AS sector_text,
       nullif(display_level, '') AS display_level, nullif(selectable, '') AS selectable,
       nullif(sort_sequence, '') AS sort_sequence
FROM sector_codes
