-- The messages of the transactions topic with their six fields as text, and the two numbers typed.
WITH decoded AS (
    SELECT *, try(decode(msg_value)) AS body FROM topic_messages WHERE topic = 'transactions'
), objects AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS body
    FROM decoded
), fields AS (
    SELECT * EXCLUDE (body), body IS NOT NULL AS is_object,
           nullif(body ->> 'customer_id', '') AS customer_id, nullif(body ->> 'month', '') AS month,
           nullif(body ->> 'category', '') AS category, nullif(body ->> 'payment_type', '') AS payment_type,
           nullif(body ->> 'spend', '') AS spend_text, nullif(body ->> 'transaction_id', '') AS id_text
    FROM objects
)
SELECT *,
       CASE WHEN regexp_full_match(spend_text, ' *[+-]?[0-9]+ *') THEN try_cast(spend_text AS INTEGER) END AS spend,
       CASE WHEN regexp_full_match(id_text, ' *[+-]?[0-9]+ *') THEN try_cast(id_text AS BIGINT) END AS transaction_id
FROM fields
