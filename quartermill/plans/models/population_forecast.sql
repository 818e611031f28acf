SELECT area_code, count(*)::INTEGER AS year_count, exp(regr_slope(ln(population), year)) - 1 AS growth_rate,
       max(year) + 1 AS forecast_year,
       exp(regr_intercept(ln(population), year) + regr_slope(ln(population), year) * forecast_year) AS forecast
FROM latest_figures WHERE population > 0 AND year BETWEEN 1900 AND 2100
GROUP BY area_code HAVING count(*) >= 3
