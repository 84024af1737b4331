-- customer_report: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE 'Above 50' END AS age_group,
       total_orders, total_sales, total_quantity, total_products,
       CASE WHEN total_sales = 0 THEN 0.0 ELSE CASE WHEN (total_orders) <> 0 THEN sign(total_sales) * sign(total_orders) * ((2 * abs((total_sales)::HUGEINT) * 10000 + abs(total_orders)) // (2 * abs(total_orders)))::DOUBLE / 10000 END END AS avg_order_value
FROM (
    SELECT f.customer_key, c.customer_number,
           c.firstname || ' ' || c.lastname AS customer_name,
           ((strftime(DATE '2025-01-01', '%Y%m%d')::INTEGER - strftime(c.birthday_date, '%Y%m%d')::INTEGER) // 10000)::INTEGER AS age,
           count(DISTINCT f.order_number) AS total_orders, sum(f.sales_amount)::BIGINT AS total_sales,
           sum(f.quantity)::BIGINT AS total_quantity, count(DISTINCT f.product_key) AS total_products
    FROM fact_sales f LEFT JOIN dimension_customers c ON f.customer_key = c.customer_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2, 3, 4)
