-- The columns that each file must deliver, with their kind and length limit.
SELECT *
FROM (VALUES
    ('orders.csv', 'order_id', 'text', 50),
    ('orders.csv', 'customer_id', 'text', 50),
    ('orders.csv', 'order_date', 'text', 30),
    ('orders.csv', 'ship_date', 'text', 30),
    ('orders.csv', 'ship_mode', 'text', 50),
    ('orders.csv', 'product_id', 'text', 50),
    ('orders.csv', 'product_name', 'text', NULL),
    ('orders.csv', 'category', 'text', 50),
    ('orders.csv', 'sub_category', 'text', 50),
    ('orders.csv', 'sales', 'amount', NULL),
    ('orders.csv', 'quantity', 'integer', NULL),
    ('orders.csv', 'discount', 'fraction', NULL),
    ('orders.csv', 'profit', 'amount', NULL),
    ('orders.csv', 'city', 'text', 100),
    ('orders.csv', 'state', 'text', 100),
    ('orders.csv', 'country', 'text', 100),
    ('orders.csv', 'region', 'text', 50),
    ('customers.csv', 'customer_id', 'text', 50),
    ('customers.csv', 'customer_name', 'text', 150),
    ('customers.csv', 'segment', 'text', 50)
) AS needed(file_name, column_name, kind, max_length)
