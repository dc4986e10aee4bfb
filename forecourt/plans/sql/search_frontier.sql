SELECT make, model, CAST(year AS INTEGER) AS year, body_type, gear,
       'https://cars.example/lst/' || make_slug || '/' || model_slug || '/bt_' || body_type
       || '?atype=C&cy=D%2CA%2CB%2CE%2CF%2CI%2CL%2CNL&damaged_listing=exclude&desc=1'
       || '&fregfrom=' || year || '&fregto=' || year
       || '&powertype=kw&pricefrom=20000&sort=age&ustate=N%2CU&gear=' || gear AS url
FROM {{crawl_plan}} AS plan,
     unnest(range(1940, year_to + 1)) AS years (year),
     {{searched_body_types}} AS bodies,
     unnest(['A', 'M', 'S']) AS gears (gear)
