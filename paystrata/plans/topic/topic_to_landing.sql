-- uses: parsed_messages
SELECT customer_id, month, category, payment_type, spend_text AS spend, id_text AS transaction_id
FROM parsed_messages
