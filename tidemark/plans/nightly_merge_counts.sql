-- Row counts of the nightly merge.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
win AS (SELECT last_success_run - INTERVAL 15 MINUTE AS lo, TIMESTAMP '2026-04-16 01:00:00' AS hi FROM s),
delta AS (
    SELECT p.policy_id FROM policies p, win WHERE p.changed_at >= win.lo AND p.changed_at < win.hi
    UNION
    SELECT q.record_id FROM refresh_queue q
    WHERE q.status = 'PENDING' AND q.batch_name = 'BATCH_POL' AND q.table_source = 'POLICIES'
      AND EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = q.record_id)
),
c AS (
    SELECT (SELECT count(*) FROM delta) AS delta_keys,
           (SELECT count(*) FROM delta d WHERE NOT EXISTS (SELECT 1 FROM policy_fact f WHERE f.policy_id = d.policy_id)) AS inserted,
           (SELECT count(*) FROM delta d WHERE EXISTS (SELECT 1 FROM policy_fact f WHERE f.policy_id = d.policy_id)) AS updated,
           (SELECT count(*) FROM policy_fact) AS fact_rows
)
SELECT delta_keys, inserted, updated, fact_rows - updated AS untouched, inserted + updated AS affected,
       fact_rows + inserted AS result_rows
FROM c
