-- Clients with the home district's name; unknown districts keep the client with a null name.
-- requires: stg_clients, stg_districts
SELECT c.client_id, c.date_of_birth, c.sex, c.district_id, d.district_name
FROM stg_clients c LEFT JOIN stg_districts d ON c.district_id = d.district_id
