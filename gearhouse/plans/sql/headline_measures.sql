-- headline_measures: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT 'Total Sales' AS measure_name, sum(sales_amount)::DOUBLE AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', count(quantity)::DOUBLE FROM fact_sales
UNION ALL SELECT 'Average Price', CASE WHEN (count(sales_amount)) <> 0 THEN sign(sum(sales_amount)) * sign(count(sales_amount)) * ((2 * abs((sum(sales_amount))::HUGEINT) * 10000 + abs(count(sales_amount))) // (2 * abs(count(sales_amount))))::DOUBLE / 10000 END FROM fact_sales
UNION ALL SELECT 'Total Nr. Orders', count(DISTINCT order_number)::DOUBLE FROM fact_sales
UNION ALL SELECT 'Total Nr. Products', count(DISTINCT product_key)::DOUBLE FROM dimension_products
UNION ALL SELECT 'Total Nr. Customers', count(customer_key)::DOUBLE FROM dimension_customers
