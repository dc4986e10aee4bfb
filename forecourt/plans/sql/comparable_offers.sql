WITH cars AS (
    SELECT *
    FROM {{distinct_offers}}
    WHERE make IS NOT NULL AND model IS NOT NULL AND first_reg_year IS NOT NULL
      AND mileage IS NOT NULL AND price > 0
), chosen AS (
    SELECT own.offer_id,
           min({gap: abs(other.mileage - own.mileage), id: other.offer_id, price: other.price}, 5)
               AS nearest
    FROM cars AS own
    JOIN cars AS other USING (make, model, first_reg_year)
    WHERE other.offer_id != own.offer_id
    GROUP BY own.offer_id
)
SELECT offer_id, coalesce(len(nearest), 0)::INTEGER AS n_comparables,
       nearest[1].id AS nearest_offer_id, nearest[-1].gap AS max_mileage_gap,
       list_avg([car.price FOR car IN nearest]) AS mean_price
FROM cars LEFT JOIN chosen USING (offer_id)
