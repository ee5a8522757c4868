-- Per listed file, the source's last change against the landed copy's time.
WITH visible AS (
  SELECT page_id, page_url,
    regexp_replace(regexp_replace(regexp_replace(html, '(?s)<!--.*?(?:-->|\z)', '', 'g'),
      '(?is)<script\b(?:[^>"'']|"[^"]*"|''[^'']*'')*>.*?(?:</script\s*>|\z)', '', 'g'),
      '(?is)<style\b(?:[^>"'']|"[^"]*"|''[^'']*'')*>.*?(?:</style\s*>|\z)', '', 'g') AS html
  FROM listing_pages WHERE http_status = 200
),
anchors AS (
  SELECT page_id, page_url, unnest(regexp_extract_all(html, '(?is)<a(?:[\s/](?:[^>"'']|"[^"]*"|''[^'']*'')*)?>.*?(?:</a\s*>|\z)', 0)) AS a
  FROM visible
),
parts AS (
  SELECT page_id, page_url,
    regexp_extract(a, '(?is)^(<a(?:[\s/](?:[^>"'']|"[^"]*"|''[^'']*'')*)?>)', 1) AS tag,
    regexp_extract(a, '(?is)^<a(?:[\s/](?:[^>"'']|"[^"]*"|''[^'']*'')*)?>(.*?)(?:</a\s*>)?$', 1) AS inner_html
  FROM anchors
),
links AS (
  SELECT page_id, page_url,
    replace(replace(replace(replace(replace(concat(regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1), regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2), regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS href,
    replace(replace(replace(replace(replace(regexp_replace(inner_html, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS text
  FROM parts
),
items AS (
  SELECT DISTINCT page_id, page_url, name FROM (
    SELECT page_id, page_url, href, text,
      list_filter(string_split(regexp_replace(href, '^/+|/+$', '', 'g'), '/'), lambda s: s <> '')[-1] AS name
    FROM links
  )
  WHERE name IS NOT NULL AND name NOT IN ('pub', 'time.series', 'pr', '.', '..')
    AND NOT starts_with(href, '?') AND NOT contains(text, '[To Parent Directory]')
),
current AS (
  SELECT page_url, arg_max(page_id, (fetched_at, page_id)) AS page_id, arg_max(http_status, (fetched_at, page_id)) AS http_status
  FROM listing_pages GROUP BY page_url
),
manifest AS (
  SELECT i.page_url, i.name, i.page_url || i.name AS source_url,
         regexp_extract(i.page_url, '([^/]+)/*$', 1) || '/' || i.name AS target_path
  FROM items i JOIN current c ON i.page_id = c.page_id AND c.http_status = 200
)
SELECT m.target_path, r.last_modified AS remote_modified, l.modified_at AS landed_modified,
       (epoch_us(r.last_modified) - epoch_us(l.modified_at)) / 1000000.0 AS lag_seconds,
       CASE WHEN r.http_status = 200 THEN l.path IS NULL OR coalesce(r.last_modified > l.modified_at, false) ELSE false END AS stale
FROM manifest m LEFT JOIN remote_files r ON r.file_url = m.source_url
LEFT JOIN landed_files l ON l.path = m.target_path
