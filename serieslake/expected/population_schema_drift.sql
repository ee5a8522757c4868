-- Responses whose record fields differ from the expected set.
WITH docs AS (
  SELECT fetch_id, json_extract(body, '$.data[*]') AS elems FROM population_fetches
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
    AND json_array_length(body, '$.data') > 0
),
objs AS (
  SELECT fetch_id, list_transform(elems, lambda e: json_keys(e)) AS keys
  FROM docs WHERE list_bool_and(list_transform(elems, lambda e: json_type(e) = 'OBJECT'))
),
drift AS (
  SELECT fetch_id,
    list_sort(list_filter(['Nation ID', 'Nation', 'Year', 'Population', 'Slug Nation'],
      lambda f: list_bool_or(list_transform(keys, lambda k: NOT list_contains(k, f))))) AS missing_fields,
    list_sort(list_distinct(list_filter(flatten(keys),
      lambda k: NOT list_contains(['Nation ID', 'Nation', 'Year', 'Population', 'Slug Nation'], k)))) AS extra_fields
  FROM objs
)
SELECT fetch_id, missing_fields, extra_fields FROM drift WHERE len(missing_fields) > 0 OR len(extra_fields) > 0
