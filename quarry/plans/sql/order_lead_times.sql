SELECT order_id, customer_id, days_purchase_to_approved, days_approved_to_carrier,
       days_carrier_to_customer, days_customer_to_estimated, delivery_minus_purchase
FROM (SELECT order_id, customer_id, order_status,
       date_diff('day', order_purchase_timestamp::DATE, order_approved_at::DATE)::INTEGER AS days_purchase_to_approved,
       date_diff('day', order_approved_at::DATE, order_delivered_carrier_date::DATE)::INTEGER AS days_approved_to_carrier,
       date_diff('day', order_delivered_carrier_date::DATE, order_delivered_customer_date::DATE)::INTEGER AS days_carrier_to_customer,
       date_diff('day', order_delivered_customer_date::DATE, order_estimated_delivery_date::DATE)::INTEGER AS days_customer_to_estimated,
       date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE)::INTEGER AS delivery_minus_purchase FROM shop_orders) g
WHERE order_status = 'delivered' AND days_purchase_to_approved >= 0
  AND days_approved_to_carrier >= 0 AND days_carrier_to_customer >= 0
