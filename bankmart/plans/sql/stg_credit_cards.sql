-- Current cards, renamed, with the issue date without its time of day.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY loaded_at DESC, line_no DESC) AS rn
        FROM cards) WHERE rn = 1
)
SELECT
    card_id AS credit_card_id,
    disp_id AS disposition_id,
    type AS credit_card_type,
    CASE WHEN regexp_full_match(substr(issued, 1, 6), '[0-9]{6}')
         THEN CAST(try_strptime('19' || substr(issued, 1, 6), '%Y%m%d') AS DATE) END AS date_of_issue
FROM cur
