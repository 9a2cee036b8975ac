-- Current client-to-account links with their role, case kept.
SELECT disp_id AS disposition_id, client_id, account_id, type
FROM (
    SELECT *, row_number() OVER (PARTITION BY disp_id ORDER BY loaded_at DESC, line_no DESC) AS rn
    FROM dispositions
) WHERE rn = 1
