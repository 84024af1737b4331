-- average_selling_price: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT CASE WHEN (count(sales_amount)) <> 0 THEN sign(sum(sales_amount)) * sign(count(sales_amount)) * ((2 * abs((sum(sales_amount))::HUGEINT) * 10000 + abs(count(sales_amount))) // (2 * abs(count(sales_amount))))::DOUBLE / 10000 END AS avg_sell_price FROM fact_sales
