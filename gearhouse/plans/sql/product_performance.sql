-- product_performance: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT product_key, product_name, product_category, product_subcategory, product_cost,
       first_order_date, last_order_date,
       ((year(last_order_date) * 12 + month(last_order_date)) - (year(first_order_date) * 12 + month(first_order_date))
        - CASE WHEN day(last_order_date) < day(first_order_date) THEN 1 ELSE 0 END)::INTEGER AS lifespan_months,
       ((2025 * 12 + 1) - (year(last_order_date) * 12 + month(last_order_date))
        - CASE WHEN 1 < day(last_order_date) THEN 1 ELSE 0 END)::INTEGER AS recency_months,
       total_orders, total_customers, total_quantity, total_sales,
       CASE WHEN total_orders <> 0 THEN sign(total_sales) * ((2 * abs(total_sales::HUGEINT) * 10000 + total_orders)
            // (2 * total_orders))::DOUBLE / 10000 END AS avg_order_revenue
FROM (
    SELECT p.product_key, p.product_name, p.product_category, p.product_subcategory, p.product_cost,
           min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
           count(DISTINCT f.order_number) AS total_orders, count(DISTINCT f.customer_key) AS total_customers,
           CASE WHEN count(f.order_date) = 0 THEN 0 ELSE sum(f.quantity) END::BIGINT AS total_quantity,
           CASE WHEN count(f.order_date) = 0 THEN 0 ELSE sum(f.sales_amount) END::BIGINT AS total_sales
    FROM dimension_products p LEFT JOIN fact_sales f ON f.product_key = p.product_key AND f.order_date IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5)
