-- Customers as appended: full name is name, a space and surname, NULL parts empty.
SELECT id AS customer_id, coalesce(name, '') || ' ' || coalesce(surname, '') AS full_name FROM policyholders
