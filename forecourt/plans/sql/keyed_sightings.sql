SELECT DISTINCT *, strftime(make_timestamp(epoch_us(scraped_at)), '%Y-%m-%d') AS utc_day
FROM staged_records
WHERE record_id NOT IN ('', 'None', 'nan')
