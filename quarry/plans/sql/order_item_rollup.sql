SELECT order_id, product_id, seller_id, count(*)::BIGINT AS number_of_items, sum(price)::DOUBLE AS price
FROM order_items GROUP BY order_id, product_id, seller_id
