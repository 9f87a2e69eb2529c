WITH pairs AS (SELECT DISTINCT i.seller_id, o.* FROM order_items i JOIN shop_orders o USING (order_id)),
flags AS (SELECT *, order_delivered_carrier_date > (SELECT min(i.shipping_limit_date) FROM order_items i
                                                    WHERE i.order_id = p.order_id AND i.seller_id = p.seller_id) AS late_handover,
                 order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late_delivery
          FROM pairs p)
SELECT s.seller_id, count(f.order_id) AS orders,
       100.0 * avg(f.late_handover::INTEGER) AS late_handover_pct, 100.0 * avg(f.late_delivery::INTEGER) AS late_delivery_pct,
       (SELECT avg(r.review_score) FROM order_reviews r JOIN pairs p ON p.order_id = r.order_id
        WHERE p.seller_id = s.seller_id) AS mean_score
FROM sellers s LEFT JOIN flags f ON f.seller_id = s.seller_id GROUP BY s.seller_id
