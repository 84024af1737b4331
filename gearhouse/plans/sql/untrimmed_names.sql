-- untrimmed_names: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT 'cust_firstname' AS column_name, cust_firstname AS value FROM crm_cust_info WHERE cust_firstname <> trim(cust_firstname)
UNION ALL SELECT 'cust_lastname', cust_lastname FROM crm_cust_info WHERE cust_lastname <> trim(cust_lastname)
