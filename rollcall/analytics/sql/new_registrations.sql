SELECT year, month, count(*) FILTER (first_slot = slot) AS new_taxpayers,
    count(*) FILTER (first_slot <= slot) AS registered_to_date
FROM id_months GROUP BY year, month
