WITH g AS (SELECT order_id, customer_id, order_status,
       date_diff('day', order_purchase_timestamp::DATE, order_approved_at::DATE)::INTEGER AS days_purchase_to_approved,
       date_diff('day', order_approved_at::DATE, order_delivered_carrier_date::DATE)::INTEGER AS days_approved_to_carrier,
       date_diff('day', order_delivered_carrier_date::DATE, order_delivered_customer_date::DATE)::INTEGER AS days_carrier_to_customer,
       date_diff('day', order_delivered_customer_date::DATE, order_estimated_delivery_date::DATE)::INTEGER AS days_customer_to_estimated,
       date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE)::INTEGER AS delivery_minus_purchase FROM shop_orders)
SELECT 'days_purchase_to_approved' AS column_name, count(days_purchase_to_approved)::BIGINT AS non_null, count(*) FILTER (WHERE days_purchase_to_approved < 0)::BIGINT AS negatives FROM g
UNION ALL
SELECT 'days_approved_to_carrier' AS column_name, count(days_approved_to_carrier)::BIGINT AS non_null, count(*) FILTER (WHERE days_approved_to_carrier < 0)::BIGINT AS negatives FROM g
UNION ALL
SELECT 'days_carrier_to_customer' AS column_name, count(days_carrier_to_customer)::BIGINT AS non_null, count(*) FILTER (WHERE days_carrier_to_customer < 0)::BIGINT AS negatives FROM g
UNION ALL
SELECT 'days_customer_to_estimated' AS column_name, count(days_customer_to_estimated)::BIGINT AS non_null, count(*) FILTER (WHERE days_customer_to_estimated < 0)::BIGINT AS negatives FROM g
UNION ALL
SELECT 'delivery_minus_purchase' AS column_name, count(delivery_minus_purchase)::BIGINT AS non_null, count(*) FILTER (WHERE delivery_minus_purchase < 0)::BIGINT AS negatives FROM g
