-- Policy applications as appended into the order target.
SELECT id AS order_id, customer_id, creation_date AS order_date FROM policy_applications
