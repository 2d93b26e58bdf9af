-- uses: all_cells
SELECT source, id, field, CASE
    WHEN value IS NULL AND field <> 'file_path' THEN 'required'
    WHEN value = '' AND field IN ('name', 'type', 'role') THEN 'required'
    WHEN length(value) > CASE field WHEN 'name' THEN 255 WHEN 'certificate' THEN 512 END
        THEN 'length'
    WHEN field = 'rating' AND try_cast(value AS DOUBLE) NOT BETWEEN 0 AND 100 THEN 'range'
    WHEN field = 'type' AND value NOT IN ('movie', 'tv_show') THEN 'choice'
    WHEN field = 'role' AND value NOT IN ('actor', 'director', 'scenarist') THEN 'choice'
END AS rule
FROM all_cells
WHERE rule IS NOT NULL
