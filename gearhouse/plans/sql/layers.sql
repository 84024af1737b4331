-- Bronze, silver and gold over the six raw extracts, as common table expressions.
-- Each query file below is appended to this WITH list.
bronze_customers AS (
    SELECT cust_id, cust_key, cust_firstname, cust_lastname, cust_maritalstatus, cust_gender,
           CASE WHEN regexp_full_match(cust_createdate, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN try_strptime(cust_createdate, '%d-%m-%Y')::DATE END AS cust_createdate
    FROM crm_cust_info
),
bronze_products AS (
    SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line,
           CASE WHEN regexp_full_match(prd_startdate, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN try_strptime(prd_startdate, '%d-%m-%Y')::DATE END AS prd_startdate,
           CASE WHEN regexp_full_match(prd_enddate, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN try_strptime(prd_enddate, '%d-%m-%Y')::DATE END AS prd_enddate
    FROM crm_prd_info
),
bronze_sales AS (
    SELECT sls_ordnum, sls_prdkey, sls_custid, sls_orderdate,
           CASE WHEN regexp_full_match(sls_shipdate, '[0-9]{8}') THEN try_strptime(sls_shipdate, '%Y%m%d')::DATE
                WHEN regexp_full_match(sls_shipdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sls_shipdate, '%Y-%m-%d')::DATE
           END AS sls_shipdate,
           CASE WHEN regexp_full_match(sls_duedate, '[0-9]{8}') THEN try_strptime(sls_duedate, '%Y%m%d')::DATE
                WHEN regexp_full_match(sls_duedate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sls_duedate, '%Y-%m-%d')::DATE
           END AS sls_duedate,
           sls_sales, sls_quantity, sls_price, extract_time
    FROM crm_sales_details
),
bronze_demographics AS (
    SELECT cid,
           CASE WHEN regexp_full_match(bdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(bdate, '%Y-%m-%d')::DATE END AS bdate,
           gen
    FROM erp_cust_az12
),
silver_customers AS (
    SELECT cust_id, cust_key, trim(cust_firstname) AS cust_firstname, trim(cust_lastname) AS cust_lastname,
           CASE upper(cust_maritalstatus) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cust_maritalstatus,
           CASE upper(cust_gender) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE cust_gender END AS cust_gender,
           cust_createdate
    FROM bronze_customers
),
silver_customers_deduped AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cust_id
            ORDER BY cust_createdate DESC NULLS LAST, cust_key NULLS FIRST, cust_firstname NULLS FIRST,
                     cust_lastname NULLS FIRST, cust_maritalstatus NULLS FIRST, cust_gender NULLS FIRST) AS rn
        FROM silver_customers)
    WHERE rn = 1
),
products_split AS (
    SELECT prd_id, prd_key, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
           substring(prd_key, 7) AS prd_key2, prd_nm, coalesce(prd_cost, 0) AS prd_cost,
           CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
                WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE prd_line END AS prd_line,
           prd_startdate,
           prd_key IS NOT NULL AND prd_startdate IS NOT NULL AS dated
    FROM bronze_products
),
silver_products AS (
    SELECT prd_id, prd_key, cat_id, prd_key2, prd_nm, prd_cost, prd_line, prd_startdate,
           CASE WHEN dated THEN lead(prd_startdate) OVER (
               PARTITION BY prd_key, dated
               ORDER BY prd_startdate, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
                        prd_line NULLS FIRST) - 1 END AS new_enddate
    FROM products_split
),
sales_nulled AS (
    SELECT * REPLACE (nullif(sls_orderdate, 0) AS sls_orderdate) FROM bronze_sales
),
sales_dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(sls_orderdate::VARCHAR, '[0-9]{8}')
             THEN try_strptime(sls_orderdate::VARCHAR, '%Y%m%d')::DATE END AS sls_orderdate)
    FROM sales_nulled
    WHERE NOT coalesce(length(sls_orderdate::VARCHAR) < 7, false)
),
sales_amount_fixed AS (
    SELECT * REPLACE (CASE WHEN sls_sales IS NULL OR sls_sales <= 0 THEN sls_price * sls_quantity
                           ELSE sls_sales END AS sls_sales)
    FROM sales_dated
),
sales_price_fixed AS (
    SELECT * REPLACE (CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales * sls_quantity
                           ELSE sls_price END AS sls_price)
    FROM sales_amount_fixed
),
silver_sales AS (
    SELECT * REPLACE (abs(sls_price) AS sls_price) FROM sales_price_fixed
),
silver_demographics AS (
    SELECT replace(cid, 'NAS', '') AS cid, bdate, gen
    FROM bronze_demographics
    WHERE NOT coalesce(bdate > DATE '2025-01-01', false)
),
silver_locations AS (
    SELECT replace(cid, '-', '') AS cid,
           CASE WHEN upper(country) IN ('US', 'USA', 'UNITED STATES') THEN 'USA'
                WHEN upper(country) = 'DE' THEN 'Germany' ELSE country END AS country
    FROM erp_loc_a101
    WHERE country IS NOT NULL AND country <> ''
),
silver_categories AS (
    SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
),
customer_rows AS (
    SELECT c.cust_id AS customer_id, c.cust_key AS customer_number, c.cust_firstname AS firstname,
           c.cust_lastname AS lastname, c.cust_gender AS gender, l.country,
           c.cust_maritalstatus AS marital_status, d.bdate AS birthday_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON c.cust_key = d.cid
    LEFT JOIN silver_locations l ON c.cust_key = l.cid
),
dimension_customers AS (
    SELECT row_number() OVER (
               ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, firstname NULLS FIRST,
                        lastname NULLS FIRST, gender NULLS FIRST, country NULLS FIRST,
                        marital_status NULLS FIRST, birthday_date NULLS FIRST) AS customer_key, *
    FROM customer_rows
),
product_rows AS (
    SELECT p.prd_id AS product_id, p.prd_key2 AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, c.cat AS product_category, c.subcat AS product_subcategory,
           c.maintenance, p.prd_cost AS product_cost, p.prd_line AS product_line,
           p.prd_startdate AS product_startdate
    FROM silver_products p
    LEFT JOIN silver_categories c ON p.cat_id = c.id
    WHERE p.new_enddate IS NULL
),
dimension_products AS (
    SELECT row_number() OVER (
               ORDER BY product_startdate NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
                        product_name NULLS FIRST, category_id NULLS FIRST, product_category NULLS FIRST,
                        product_subcategory NULLS FIRST, maintenance NULLS FIRST,
                        product_cost NULLS FIRST, product_line NULLS FIRST) AS product_key, *
    FROM product_rows
),
fact_sales AS (
    SELECT s.sls_ordnum AS order_number, dc.customer_key, dp.product_key, s.sls_orderdate AS order_date,
           s.sls_shipdate AS ship_date, s.sls_duedate AS due_date, s.sls_sales AS sales_amount,
           s.sls_quantity AS quantity, s.sls_price AS unit_price
    FROM silver_sales s
    LEFT JOIN dimension_products dp ON trim(s.sls_prdkey) = trim(dp.product_number)
    LEFT JOIN dimension_customers dc ON s.sls_custid = dc.customer_id
),
fact_with_product AS (
    SELECT f.*, p.product_name, p.product_category, p.product_subcategory
    FROM fact_sales f LEFT JOIN dimension_products p ON f.product_key = p.product_key
)
