SELECT l."SalesOrderID", l."SalesOrderDetailID", l."OrderQty", l."ProductID", l."UnitPrice", l."UnitPriceDiscount",
       h."OrderDate", h."ShipDate", h."OnlineOrderFlag", h."AccountNumber", h."CustomerID", h."SalesPersonID", h."Freight"
FROM order_line_extract AS l LEFT JOIN order_header_extract AS h ON l."SalesOrderID" = h."SalesOrderID"
