SELECT DISTINCT 'product_extract' AS table_name, 'ProductCategoryName' AS column_name, "ProductCategoryName" AS value FROM product_extract
UNION ALL
SELECT DISTINCT 'product_extract' AS table_name, 'MakeFlag' AS column_name, "MakeFlag" AS value FROM product_extract
UNION ALL
SELECT DISTINCT 'product_extract' AS table_name, 'ProductSubCategoryName' AS column_name, "ProductSubCategoryName" AS value FROM product_extract
UNION ALL
SELECT DISTINCT 'order_header_extract' AS table_name, 'OnlineOrderFlag' AS column_name, "OnlineOrderFlag" AS value FROM order_header_extract
UNION ALL
SELECT DISTINCT 'order_header_extract' AS table_name, 'OrderDate' AS column_name, "OrderDate" AS value FROM order_header_extract
UNION ALL
SELECT DISTINCT 'order_line_extract' AS table_name, 'UnitPriceDiscount' AS column_name, "UnitPriceDiscount" AS value FROM order_line_extract
