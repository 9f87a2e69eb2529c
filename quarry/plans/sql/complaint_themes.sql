WITH t(theme, phrase) AS (
  VALUES ('missing', 'faltando'), ('missing', 'veio só'), ('not_received', 'não recebi'), ('broken', 'quebrado'), ('slow', 'demorou'),
         ('quality', 'má qualidade'), ('service', 'atendimento péssimo'), ('service', 'não responde')),
k AS (
  SELECT DISTINCT order_id, coalesce(product_category_name_english, 'unknown') AS category
  FROM order_items LEFT JOIN products USING (product_id) LEFT JOIN category_names USING (product_category_name)),
c AS (
  SELECT row_number() OVER () AS id, r.order_id, lower(review_comment_message) AS text
  FROM order_reviews r WHERE regexp_matches(review_comment_message, '\S')),
x AS (SELECT id, text, coalesce(category, 'unknown') AS category FROM c LEFT JOIN k USING (order_id)),
n AS (SELECT category, count(*)::BIGINT AS comments FROM x GROUP BY 1),
f AS (SELECT DISTINCT id, category, theme FROM x JOIN t ON contains(text, phrase))
SELECT category, theme, count(*)::BIGINT AS matches, comments, 100.0::DOUBLE * count(*) / comments AS match_pct
FROM f JOIN n USING (category) GROUP BY category, theme, comments
