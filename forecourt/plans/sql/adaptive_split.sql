SELECT make, model, level, year, body_type, gear,
       concat(
           'https://cars.example/lst/', make_slug, '/', model_slug, '/bt_' || body_type,
           '?atype=C&cy=D%2CA%2CB%2CE%2CF%2CI%2CL%2CNL&damaged_listing=exclude&desc=1',
           '&fregfrom=' || year, '&fregto=', coalesce(year, year_to),
           '&powertype=kw&pricefrom=20000&sort=age&ustate=N%2CU', '&gear=' || gear
       ) AS url,
       n_offers, n_offers > 400 AS overflow
FROM {{search_tree}}
WHERE n_offers <= 400 OR level = 3
