SELECT *,
    'Year(' || year || '), unemployment % : '
        || coalesce(unemployed_percentage_to_labor::VARCHAR, 'null')
        || ', footnotes: ' || coalesce(footnotes, 'null') AS report_line
FROM unemployment_stats
ORDER BY year
