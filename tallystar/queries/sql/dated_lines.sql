-- The staged order lines with their dates read.
SELECT *,
       if(regexp_full_match(order_date, '\d{4}-\d\d?-\d\d?') AND order_date >= '0001',
          try_cast(order_date AS DATE), NULL) AS ordered_on,
       if(regexp_full_match(ship_date, '\d{4}-\d\d?-\d\d?') AND ship_date >= '0001',
          try_cast(ship_date AS DATE), NULL) AS shipped_on,
       (order_date IS NOT NULL AND ordered_on IS NULL)
           OR (ship_date IS NOT NULL AND shipped_on IS NULL) AS unreadable
FROM staging_orders
