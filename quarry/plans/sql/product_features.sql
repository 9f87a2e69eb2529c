SELECT p.product_id,
       coalesce(c.product_category_name_english, p.product_category_name) AS product_category_name_english,
       p.product_description_lenght, p.product_photos_qty, p.product_weight_g,
       p.product_length_cm * p.product_height_cm * p.product_width_cm AS volume_cm3
FROM products p LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
WHERE p.product_category_name IS NOT NULL AND p.product_description_lenght IS NOT NULL
  AND p.product_photos_qty IS NOT NULL AND p.product_weight_g IS NOT NULL
  AND p.product_length_cm IS NOT NULL AND p.product_height_cm IS NOT NULL
  AND p.product_width_cm IS NOT NULL
