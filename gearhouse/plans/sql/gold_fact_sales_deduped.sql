-- gold_fact_sales_deduped: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT s.sls_ordnum AS order_number, dc.customer_key, dp.product_key, s.sls_orderdate AS order_date,
       s.sls_shipdate AS ship_date, s.sls_duedate AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS unit_price
FROM silver_sales s
LEFT JOIN dimension_products dp ON trim(s.sls_prdkey) = trim(dp.product_number)
LEFT JOIN (
    SELECT row_number() OVER (
               ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, firstname NULLS FIRST,
                        lastname NULLS FIRST, gender NULLS FIRST, country NULLS FIRST,
                        marital_status NULLS FIRST, birthday_date NULLS FIRST) AS customer_key, *
    FROM (
        SELECT c.cust_id AS customer_id, c.cust_key AS customer_number, c.cust_firstname AS firstname,
               c.cust_lastname AS lastname, c.cust_gender AS gender, l.country,
               c.cust_maritalstatus AS marital_status, d.bdate AS birthday_date
        FROM silver_customers_deduped c
        LEFT JOIN silver_demographics d ON c.cust_key = d.cid
        LEFT JOIN silver_locations l ON c.cust_key = l.cid)
) dc ON s.sls_custid = dc.customer_id
