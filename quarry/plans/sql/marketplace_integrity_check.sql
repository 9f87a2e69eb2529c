WITH sums AS (SELECT (SELECT sum(payment_value) FROM order_payments p WHERE p.order_id = o.order_id) AS paid,
                     (SELECT sum(price + freight_value) FROM order_items i WHERE i.order_id = o.order_id) AS cost
              FROM shop_orders o)
SELECT 'paid_total' AS rule, count(paid - cost) AS checked,
       count(*) FILTER (round(abs(paid - cost), 6) >= 0.005) AS violations FROM sums
UNION ALL SELECT 'shop_orders.customer_id', count(customer_id),
       count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM shop_customers)) FROM shop_orders
UNION ALL SELECT 'order_items.order_id', count(order_id),
       count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) FROM order_items
UNION ALL SELECT 'order_payments.order_id', count(order_id),
       count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) FROM order_payments
UNION ALL SELECT 'order_reviews.order_id', count(order_id),
       count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) FROM order_reviews
UNION ALL SELECT 'order_items.product_id', count(product_id),
       count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products)) FROM order_items
UNION ALL SELECT 'order_items.seller_id', count(seller_id),
       count(seller_id) FILTER (seller_id NOT IN (SELECT seller_id FROM sellers)) FROM order_items
UNION ALL SELECT 'products.product_category_name', count(product_category_name),
       count(product_category_name) FILTER (product_category_name NOT IN
           (SELECT product_category_name FROM category_names)) FROM products
