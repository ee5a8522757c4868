-- Parent link, root-to-sector path and depth of every sector lookup row.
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
)
SELECT l.seq AS sort_sequence, l.code AS sector_code, l.name AS sector_name, p.code AS parent_code,
       w.path, CAST(w.depth AS INTEGER) AS depth
FROM links l
JOIN (SELECT * FROM walk WHERE cur IS NULL) w ON w.seq = l.seq
LEFT JOIN links p ON p.seq = l.parent_seq
