-- duplicate_customers: the rows the query returns, in DuckDB SQL over the raw extracts.
, people AS (
    SELECT DISTINCT c.cust_id AS id, d.bdate AS birth, lower(c.cust_firstname || ' ' || c.cust_lastname) AS name
    FROM silver_customers_deduped c JOIN silver_demographics d ON d.cid = c.cust_key AND d.bdate IS NOT NULL
    WHERE c.cust_id IS NOT NULL AND c.cust_firstname <> '' AND c.cust_lastname <> ''
),
links AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM people a JOIN people b ON a.birth = b.birth AND a.id <> b.id
    WHERE abs(length(a.name) - length(b.name)) <= 2 AND levenshtein(a.name, b.name) <= 2
),
reached AS (
    WITH RECURSIVE r AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM r JOIN links l ON r.b = l.a) SELECT * FROM r
),
grouped AS (SELECT a AS customer_id, least(a, min(b)) AS group_id FROM reached GROUP BY a)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
