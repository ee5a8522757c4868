-- Best year of every series by the sum of its quarterly values, with labels.
-- NaN is the highest total, and of equal totals the earliest year wins.
FROM clean_observations
|> WHERE array_contains(:periods, period)
|> AGGREGATE sum(value) AS total_value GROUP BY series_id, year
|> AGGREGATE max_by(struct(year, total_value), struct(total_value, -year)) AS top GROUP BY series_id
|> AS winner
|> LEFT JOIN clean_series AS about ON about.series_id = winner.series_id
|> LEFT JOIN clean_measure USING (measure_code)
|> LEFT JOIN clean_sector USING (sector_code)
|> SELECT
     winner.series_id,
     top.year,
     top.total_value,
     measure_text AS measure,
     sector_name AS industry,
     if(about.series_id IS NULL, NULL, concat_ws(' - ', sector_name, measure_text)) AS series_title
