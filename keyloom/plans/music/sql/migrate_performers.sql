SELECT * REPLACE (list_sort(list_distinct(coalesce(styles, []))) AS styles) FROM performers
