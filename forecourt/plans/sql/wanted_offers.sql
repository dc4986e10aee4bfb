SELECT *
FROM {{distinct_offers}} AS offered
JOIN {{crawl_plan}} AS plan USING (make, model)
WHERE first_reg_year <= year_to AND price >= 20000 AND damaged IS NOT TRUE
