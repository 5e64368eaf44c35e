SELECT 'product_extract' AS table_name, 'ProductID' AS column_name, CAST(max(length("ProductID")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'product_extract' AS table_name, 'ProductDesc' AS column_name, CAST(max(length("ProductDesc")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'product_extract' AS table_name, 'ProductNumber' AS column_name, CAST(max(length("ProductNumber")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'product_extract' AS table_name, 'MakeFlag' AS column_name, CAST(max(length("MakeFlag")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'product_extract' AS table_name, 'Color' AS column_name, CAST(max(length("Color")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'product_extract' AS table_name, 'SafetyStockLevel' AS column_name, CAST(max(length("SafetyStockLevel")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'product_extract' AS table_name, 'ReorderPoint' AS column_name, CAST(max(length("ReorderPoint")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'product_extract' AS table_name, 'StandardCost' AS column_name, CAST(max(length("StandardCost")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'product_extract' AS table_name, 'ListPrice' AS column_name, CAST(max(length("ListPrice")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'product_extract' AS table_name, 'Size' AS column_name, CAST(max(length("Size")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'product_extract' AS table_name, 'SizeUnitMeasureCode' AS column_name, CAST(max(length("SizeUnitMeasureCode")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'product_extract' AS table_name, 'Weight' AS column_name, CAST(max(length("Weight")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'product_extract' AS table_name, 'WeightUnitMeasureCode' AS column_name, CAST(max(length("WeightUnitMeasureCode")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'product_extract' AS table_name, 'ProductCategoryName' AS column_name, CAST(max(length("ProductCategoryName")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'product_extract' AS table_name, 'ProductSubCategoryName' AS column_name, CAST(max(length("ProductSubCategoryName")) AS INTEGER) AS max_len FROM product_extract
UNION ALL
SELECT 'order_header_extract' AS table_name, 'SalesOrderID' AS column_name, CAST(max(length("SalesOrderID")) AS INTEGER) AS max_len FROM order_header_extract
UNION ALL
SELECT 'order_header_extract' AS table_name, 'OrderDate' AS column_name, CAST(max(length("OrderDate")) AS INTEGER) AS max_len FROM order_header_extract
UNION ALL
SELECT 'order_header_extract' AS table_name, 'ShipDate' AS column_name, CAST(max(length("ShipDate")) AS INTEGER) AS max_len FROM order_header_extract
UNION ALL
SELECT 'order_header_extract' AS table_name, 'OnlineOrderFlag' AS column_name, CAST(max(length("OnlineOrderFlag")) AS INTEGER) AS max_len FROM order_header_extract
UNION ALL
SELECT 'order_header_extract' AS table_name, 'AccountNumber' AS column_name, CAST(max(length("AccountNumber")) AS INTEGER) AS max_len FROM order_header_extract
UNION ALL
SELECT 'order_header_extract' AS table_name, 'CustomerID' AS column_name, CAST(max(length("CustomerID")) AS INTEGER) AS max_len FROM order_header_extract
UNION ALL
SELECT 'order_header_extract' AS table_name, 'SalesPersonID' AS column_name, CAST(max(length("SalesPersonID")) AS INTEGER) AS max_len FROM order_header_extract
UNION ALL
SELECT 'order_header_extract' AS table_name, 'Freight' AS column_name, CAST(max(length("Freight")) AS INTEGER) AS max_len FROM order_header_extract
UNION ALL
SELECT 'order_line_extract' AS table_name, 'SalesOrderID' AS column_name, CAST(max(length("SalesOrderID")) AS INTEGER) AS max_len FROM order_line_extract
UNION ALL
SELECT 'order_line_extract' AS table_name, 'SalesOrderDetailID' AS column_name, CAST(max(length("SalesOrderDetailID")) AS INTEGER) AS max_len FROM order_line_extract
UNION ALL
SELECT 'order_line_extract' AS table_name, 'OrderQty' AS column_name, CAST(max(length("OrderQty")) AS INTEGER) AS max_len FROM order_line_extract
UNION ALL
SELECT 'order_line_extract' AS table_name, 'ProductID' AS column_name, CAST(max(length("ProductID")) AS INTEGER) AS max_len FROM order_line_extract
UNION ALL
SELECT 'order_line_extract' AS table_name, 'UnitPrice' AS column_name, CAST(max(length("UnitPrice")) AS INTEGER) AS max_len FROM order_line_extract
UNION ALL
SELECT 'order_line_extract' AS table_name, 'UnitPriceDiscount' AS column_name, CAST(max(length("UnitPriceDiscount")) AS INTEGER) AS max_len FROM order_line_extract
