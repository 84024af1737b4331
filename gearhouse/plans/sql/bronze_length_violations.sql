-- bronze_length_violations: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT * FROM (
SELECT 'crm_cust_info' AS source, 'cust_key' AS column_name, cust_key AS value, length(cust_key)::INTEGER AS value_length FROM crm_cust_info WHERE length(cust_key) > 70
UNION ALL SELECT 'crm_cust_info', 'cust_firstname', cust_firstname, length(cust_firstname) FROM crm_cust_info WHERE length(cust_firstname) > 50
UNION ALL SELECT 'crm_cust_info', 'cust_lastname', cust_lastname, length(cust_lastname) FROM crm_cust_info WHERE length(cust_lastname) > 50
UNION ALL SELECT 'crm_cust_info', 'cust_maritalstatus', cust_maritalstatus, length(cust_maritalstatus) FROM crm_cust_info WHERE length(cust_maritalstatus) > 1
UNION ALL SELECT 'crm_cust_info', 'cust_gender', cust_gender, length(cust_gender) FROM crm_cust_info WHERE length(cust_gender) > 1
UNION ALL SELECT 'crm_prd_info', 'prd_key', prd_key, length(prd_key) FROM crm_prd_info WHERE length(prd_key) > 255
UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm, length(prd_nm) FROM crm_prd_info WHERE length(prd_nm) > 255
UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, length(prd_line) FROM crm_prd_info WHERE length(prd_line) > 255
UNION ALL SELECT 'crm_sales_details', 'sls_ordnum', sls_ordnum, length(sls_ordnum) FROM crm_sales_details WHERE length(sls_ordnum) > 50
UNION ALL SELECT 'crm_sales_details', 'sls_prdkey', sls_prdkey, length(sls_prdkey) FROM crm_sales_details WHERE length(sls_prdkey) > 50
UNION ALL SELECT 'erp_cust_az12', 'cid', cid, length(cid) FROM erp_cust_az12 WHERE length(cid) > 50
UNION ALL SELECT 'erp_cust_az12', 'gen', gen, length(gen) FROM erp_cust_az12 WHERE length(gen) > 10
UNION ALL SELECT 'erp_loc_a101', 'cid', cid, length(cid) FROM erp_loc_a101 WHERE length(cid) > 50
UNION ALL SELECT 'erp_loc_a101', 'country', country, length(country) FROM erp_loc_a101 WHERE length(country) > 50
UNION ALL SELECT 'erp_px_cat_g1v2', 'id', id, length(id) FROM erp_px_cat_g1v2 WHERE length(id) > 50
UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat, length(cat) FROM erp_px_cat_g1v2 WHERE length(cat) > 50
UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat, length(subcat) FROM erp_px_cat_g1v2 WHERE length(subcat) > 50
UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, length(maintenance) FROM erp_px_cat_g1v2 WHERE length(maintenance) > 50)
