SELECT "SalesOrderID", "OrderDate", CAST(trim("OrderDate") || '-01' AS DATE) AS repaired_date
FROM order_header_extract
WHERE length(trim("OrderDate")) = 7
