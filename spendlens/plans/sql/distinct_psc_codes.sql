SELECT DISTINCT product_or_service_code FROM psc_extract WHERE product_or_service_code IS NOT NULL ORDER BY 1
