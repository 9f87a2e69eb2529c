-- For every document the one that stays of its group of equal texts, white space aside.
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
), ranked AS (
    SELECT doc_id, content,
           count(*) OVER (PARTITION BY content) AS group_size,
           first_value(doc_id) OVER best AS keep_id,
           row_number() OVER best AS place
    FROM texts
    WINDOW best AS (PARTITION BY content ORDER BY characters DESC, doc_id NULLS LAST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT doc_id, keep_id, group_size, place = 1 AS kept, sha256(content) AS text_sha256
FROM ranked
