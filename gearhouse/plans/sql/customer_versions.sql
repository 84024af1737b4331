-- customer_versions: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT cust_id, cust_key, cust_firstname, cust_lastname, cust_maritalstatus, cust_gender, cust_createdate,
       cust_createdate AS valid_from, nxt - 1 AS valid_to, nxt IS NULL AS is_current
FROM (SELECT *, lead(cust_createdate) OVER (PARTITION BY cust_id ORDER BY cust_createdate, cust_key NULLS FIRST,
             cust_firstname NULLS FIRST, cust_lastname NULLS FIRST, cust_maritalstatus NULLS FIRST, cust_gender NULLS FIRST) AS nxt
      FROM (SELECT DISTINCT * FROM silver_customers WHERE cust_id IS NOT NULL AND cust_createdate IS NOT NULL))
