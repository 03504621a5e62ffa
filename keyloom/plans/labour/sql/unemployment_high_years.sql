SELECT year, unemployed_percentage_to_labor
FROM unemployment_stats
WHERE unemployed_percentage_to_labor > 8 AND NOT isnan(unemployed_percentage_to_labor)
ORDER BY year
