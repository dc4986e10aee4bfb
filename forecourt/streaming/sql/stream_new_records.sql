SELECT DISTINCT ON (record_id) record_id, row_id, batch_id, scraped_at, make_orig, model_orig, price
FROM staged_records
ANTI JOIN listings USING (record_id)
WHERE record_id NOT IN ('', 'None', 'nan')
ORDER BY record_id, row_id
