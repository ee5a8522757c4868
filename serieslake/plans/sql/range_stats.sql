-- Mean and sample standard deviation of population over an inclusive year range.
SELECT
  avg(population) AS mean_population,
  stddev_samp(population) AS stddev_population
FROM clean_population
WHERE year BETWEEN :lo AND :hi
