-- category_share: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT products, total_sales, overall_sales,
       CASE WHEN (overall_sales) <> 0 THEN sign(total_sales * 100) * sign(overall_sales) * ((2 * abs((total_sales * 100)::HUGEINT) * 100 + abs(overall_sales)) // (2 * abs(overall_sales)))::DOUBLE / 100 END AS percentage_of_total
FROM (SELECT products, total_sales, (sum(total_sales) OVER ())::BIGINT AS overall_sales
      FROM (SELECT product_category AS products, sum(sales_amount)::BIGINT AS total_sales
            FROM fact_with_product GROUP BY 1))
