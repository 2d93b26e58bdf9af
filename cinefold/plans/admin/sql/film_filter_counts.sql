SELECT type, date_filter,
       count(*) FILTER (first IS NULL OR creation_date BETWEEN first AND last) AS films
FROM film_work, (VALUES
    ('any', NULL, NULL),
    ('today', DATE '2024-06-20', DATE '2024-06-20'),
    ('past_7_days', DATE '2024-06-13', DATE '2024-06-20'),
    ('this_month', DATE '2024-06-01', DATE '2024-06-30'),
    ('this_year', DATE '2024-01-01', DATE '2024-12-31')
) AS periods(date_filter, first, last)
GROUP BY type, date_filter
