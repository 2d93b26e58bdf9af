-- uses: search_matches, listed_columns
SELECT *
FROM search_matches JOIN listed_columns USING (entity, id)
WHERE CASE WHEN entity <> 'film_work' THEN name_filter IS NULL OR name = name_filter
      ELSE (type_filter IS NULL OR type = type_filter) AND CASE date_filter
          WHEN 'today' THEN creation_date = asked_on
          WHEN 'past_7_days' THEN creation_date BETWEEN asked_on - 7 AND asked_on
          WHEN 'this_month' THEN last_day(creation_date) = last_day(asked_on)
          WHEN 'this_year' THEN year(creation_date) = year(asked_on)
          ELSE true END
      END
