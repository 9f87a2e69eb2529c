SELECT 'order_id' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(order_id)::BIGINT AS non_null, (count(*) - count(order_id))::BIGINT AS nulls FROM shop_orders
UNION ALL
SELECT 'customer_id' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(customer_id)::BIGINT AS non_null, (count(*) - count(customer_id))::BIGINT AS nulls FROM shop_orders
UNION ALL
SELECT 'order_status' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(order_status)::BIGINT AS non_null, (count(*) - count(order_status))::BIGINT AS nulls FROM shop_orders
UNION ALL
SELECT 'order_purchase_timestamp' AS column_name, 'timestamp_ntz' AS data_type, count(*)::BIGINT AS rows, count(order_purchase_timestamp)::BIGINT AS non_null, (count(*) - count(order_purchase_timestamp))::BIGINT AS nulls FROM shop_orders
UNION ALL
SELECT 'order_approved_at' AS column_name, 'timestamp_ntz' AS data_type, count(*)::BIGINT AS rows, count(order_approved_at)::BIGINT AS non_null, (count(*) - count(order_approved_at))::BIGINT AS nulls FROM shop_orders
UNION ALL
SELECT 'order_delivered_carrier_date' AS column_name, 'timestamp_ntz' AS data_type, count(*)::BIGINT AS rows, count(order_delivered_carrier_date)::BIGINT AS non_null, (count(*) - count(order_delivered_carrier_date))::BIGINT AS nulls FROM shop_orders
UNION ALL
SELECT 'order_delivered_customer_date' AS column_name, 'timestamp_ntz' AS data_type, count(*)::BIGINT AS rows, count(order_delivered_customer_date)::BIGINT AS non_null, (count(*) - count(order_delivered_customer_date))::BIGINT AS nulls FROM shop_orders
UNION ALL
SELECT 'order_estimated_delivery_date' AS column_name, 'timestamp_ntz' AS data_type, count(*)::BIGINT AS rows, count(order_estimated_delivery_date)::BIGINT AS non_null, (count(*) - count(order_estimated_delivery_date))::BIGINT AS nulls FROM shop_orders
