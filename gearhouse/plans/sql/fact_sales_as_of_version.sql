-- fact_sales_as_of_version: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT s.sls_ordnum AS order_number, dc.customer_key, v.prd_id AS product_id, v.prd_cost AS product_cost,
       s.sls_orderdate AS order_date, s.sls_shipdate AS ship_date, s.sls_duedate AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS unit_price
FROM silver_sales s
LEFT JOIN silver_products v ON v.prd_key2 = trim(s.sls_prdkey) AND v.prd_startdate <= s.sls_orderdate
                           AND (v.new_enddate IS NULL OR s.sls_orderdate <= v.new_enddate)
LEFT JOIN dimension_customers dc ON s.sls_custid = dc.customer_id
