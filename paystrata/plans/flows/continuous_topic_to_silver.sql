-- uses: parsed_messages
SELECT customer_id, month AS transaction_month, category, payment_type, spend, transaction_id
FROM parsed_messages
WHERE customer_id IS NOT NULL AND (spend IS NOT NULL OR spend_text IS NULL)
  AND (transaction_id IS NOT NULL OR id_text IS NULL)
