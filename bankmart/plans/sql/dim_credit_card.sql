-- requires: stg_credit_cards
SELECT credit_card_id, credit_card_type, date_of_issue, DATE '9999-12-31' AS date_of_expiry, disposition_id
FROM stg_credit_cards
