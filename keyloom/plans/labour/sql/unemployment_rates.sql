SELECT year, unemployed_percentage_to_labor,
    'Year(' || year || '), unemployment % : '
        || coalesce(unemployed_percentage_to_labor::VARCHAR, 'null') AS report_line
FROM unemployment_stats
ORDER BY year
