-- The values of a series in one period of every year, with that year's population.
FROM clean_observations
|> WHERE series_id = :series_id AND period = :period
|> LEFT JOIN clean_population USING (year)
|> SELECT year, series_id, period, value, footnote_codes, population
