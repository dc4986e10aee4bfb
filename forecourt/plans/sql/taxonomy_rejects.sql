WITH checked AS (
    SELECT *, TRY_CAST(sheet_row AS INTEGER) AS row_no,
           CASE WHEN NOT regexp_full_match(sheet_row, '[0-9]+')
                  OR NOT coalesce(row_no BETWEEN 1 AND 12666, false) THEN 'out_of_range'
                WHEN make_name IS NULL THEN 'no_make'
                WHEN model_name IS NULL THEN 'no_model'
                WHEN NOT regexp_full_match(coalesce(scrape_setting, ''), 'All|[0-9]{4}')
                THEN 'bad_setting' END AS flaw
    FROM taxonomy
    WHERE scrape_setting IS DISTINCT FROM 'No'
)
SELECT sheet_row, make_name, model_name, scrape_setting, coalesce(flaw, 'superseded') AS reason
FROM checked
WHERE flaw IS NOT NULL OR EXISTS (
    SELECT 1 FROM checked AS later
    WHERE later.flaw IS NULL AND later.row_no > checked.row_no
      AND lower(later.make_name) = lower(checked.make_name)
      AND lower(later.model_name) = lower(checked.model_name)
)
