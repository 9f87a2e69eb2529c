WITH features AS (
  SELECT r.review_id, r.order_id, l.product_id, l.seller_id, r.review_score, k.customer_id,
         cu.customer_unique_id, k.days_purchase_to_approved, k.days_approved_to_carrier,
         k.days_carrier_to_customer, k.days_customer_to_estimated, k.delivery_minus_purchase,
         pay.total_payments_method, pay.total_payment_value, pay.num_of_installments, pay.is_boleto,
         pay.is_credit_card, pay.is_debit_card, pay.is_voucher, l.number_of_items, l.price,
         pr.product_description_lenght, pr.product_photos_qty, pr.product_weight_g, pr.volume_cm3,
         pr.product_category_name_english,
         (CASE WHEN trim(cu.customer_state) = trim(s.seller_state) THEN 1 ELSE 0 END)::INTEGER AS state_is_equal,
         (CASE WHEN r.review_score <= 2 THEN 0 WHEN r.review_score = 3 THEN 1
               WHEN r.review_score >= 4 THEN 2 END)::INTEGER AS review_category
  FROM order_reviews r
  JOIN (SELECT order_id, customer_id, days_purchase_to_approved, days_approved_to_carrier,
       days_carrier_to_customer, days_customer_to_estimated, delivery_minus_purchase
FROM (SELECT order_id, customer_id, order_status,
       date_diff('day', order_purchase_timestamp::DATE, order_approved_at::DATE)::INTEGER AS days_purchase_to_approved,
       date_diff('day', order_approved_at::DATE, order_delivered_carrier_date::DATE)::INTEGER AS days_approved_to_carrier,
       date_diff('day', order_delivered_carrier_date::DATE, order_delivered_customer_date::DATE)::INTEGER AS days_carrier_to_customer,
       date_diff('day', order_delivered_customer_date::DATE, order_estimated_delivery_date::DATE)::INTEGER AS days_customer_to_estimated,
       date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE)::INTEGER AS delivery_minus_purchase FROM shop_orders) g
WHERE order_status = 'delivered' AND days_purchase_to_approved >= 0
  AND days_approved_to_carrier >= 0 AND days_carrier_to_customer >= 0) k ON k.order_id = r.order_id
  LEFT JOIN (SELECT order_id, max(payment_sequential)::INTEGER AS total_payments_method,
       sum(payment_value)::DOUBLE AS total_payment_value,
       sum(payment_installments)::BIGINT AS num_of_installments,
       max(CASE WHEN payment_type = 'boleto' THEN 1 ELSE 0 END)::INTEGER AS is_boleto,
       max(CASE WHEN payment_type = 'credit_card' THEN 1 ELSE 0 END)::INTEGER AS is_credit_card,
       max(CASE WHEN payment_type = 'debit_card' THEN 1 ELSE 0 END)::INTEGER AS is_debit_card,
       max(CASE WHEN payment_type = 'voucher' THEN 1 ELSE 0 END)::INTEGER AS is_voucher
FROM (SELECT * FROM order_payments WHERE payment_type <> 'not_defined') p GROUP BY order_id) pay ON pay.order_id = r.order_id
  LEFT JOIN (SELECT order_id, product_id, seller_id, count(*)::BIGINT AS number_of_items, sum(price)::DOUBLE AS price
FROM order_items GROUP BY order_id, product_id, seller_id) l ON l.order_id = r.order_id
  LEFT JOIN shop_customers cu ON cu.customer_id = k.customer_id
  LEFT JOIN (SELECT p.product_id,
       coalesce(c.product_category_name_english, p.product_category_name) AS product_category_name_english,
       p.product_description_lenght, p.product_photos_qty, p.product_weight_g,
       p.product_length_cm * p.product_height_cm * p.product_width_cm AS volume_cm3
FROM products p LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
WHERE p.product_category_name IS NOT NULL AND p.product_description_lenght IS NOT NULL
  AND p.product_photos_qty IS NOT NULL AND p.product_weight_g IS NOT NULL
  AND p.product_length_cm IS NOT NULL AND p.product_height_cm IS NOT NULL
  AND p.product_width_cm IS NOT NULL) pr ON pr.product_id = l.product_id
  LEFT JOIN sellers s ON s.seller_id = l.seller_id),

s AS (SELECT product_category_name_english, avg(delivery_minus_purchase::DOUBLE) AS mean_days,
             count(*)::BIGINT AS reviews
      FROM features WHERE product_category_name_english IS NOT NULL GROUP BY 1)
SELECT * FROM s WHERE mean_days IS NOT NULL
ORDER BY mean_days DESC, reviews DESC, product_category_name_english LIMIT 10
