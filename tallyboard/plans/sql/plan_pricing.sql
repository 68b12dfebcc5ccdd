SELECT * FROM (VALUES
    ('free', CAST(0 AS DECIMAL(18, 2)), CAST(0 AS DECIMAL(18, 2))),
    ('pro', CAST(10 AS DECIMAL(18, 2)), CAST(100 AS DECIMAL(18, 2))),
    ('pro_plus', CAST(15 AS DECIMAL(18, 2)), CAST(150 AS DECIMAL(18, 2)))
) AS t(plan, monthly_price, annual_price)
