-- Current accounts whose number of exact 'OWNER' links is not one.
WITH
acc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY loaded_at DESC, line_no DESC) rn FROM bank_accounts) WHERE rn = 1),
dsp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY disp_id ORDER BY loaded_at DESC, line_no DESC) rn FROM dispositions) WHERE rn = 1),
counted AS (
    SELECT a.account_id,
        count(*) FILTER (WHERE d.type = 'OWNER') AS owners,
        count(*) FILTER (WHERE upper(trim(d.type)) = 'OWNER' AND d.type <> 'OWNER') AS near_owner_links
    FROM acc a LEFT JOIN dsp d ON a.account_id = d.account_id
    GROUP BY a.account_id
)
SELECT account_id, owners, near_owner_links FROM counted WHERE owners <> 1
