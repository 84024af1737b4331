-- product_report: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT product_name, product_category, product_subcategory, sales_amount, quantity, unit_price, revenue,
       CASE WHEN revenue BETWEEN 0 AND 1500 THEN 'Low Performers' WHEN revenue BETWEEN 1501 AND 3000 THEN 'Mid Performers'
            WHEN revenue > 3000 THEN 'High Performers' END AS revenue_groups
FROM (SELECT *, CASE WHEN sales_amount = 0 THEN 0 ELSE sales_amount::BIGINT * quantity END AS revenue FROM fact_with_product)
