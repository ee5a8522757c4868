-- Sector code to label, trimmed, every row kept.
SELECT trim(sector_code, ' ') AS sector_code, trim(sector_text, ' ') AS sector_name FROM sector_codes
