-- The policy and the cover fact after one nightly run that loads both.
WITH policy_rows AS (
    WITH state AS (
        SELECT *
        FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
        QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
    ),
    win AS (
        SELECT last_success_run - INTERVAL 15 MINUTE AS lo, TIMESTAMP '2026-04-16 01:00:00' AS hi
        FROM state
    ),
    delta AS (
        SELECT p.policy_id
        FROM policies p, win
        WHERE p.changed_at >= win.lo AND p.changed_at < win.hi AND p.policy_id IS NOT NULL
        UNION
        SELECT q.record_id
        FROM refresh_queue q
        WHERE q.status = 'PENDING' AND q.batch_name = 'BATCH_POL' AND q.table_source = 'POLICIES'
          AND EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = q.record_id)
    ),
    incoming AS (
        SELECT p.* FROM policies p WHERE p.policy_id IN (SELECT policy_id FROM delta)
    )
    SELECT f.policy_id,
           CASE WHEN i.policy_id IS NOT NULL THEN i.premium ELSE f.premium END AS premium,
           f.contract_date,
           CASE WHEN i.policy_id IS NOT NULL THEN i.agent_id ELSE f.agent_id END AS agent_id,
           f.product_code,
           CASE WHEN i.policy_id IS NOT NULL THEN i.status ELSE f.status END AS status,
           f.inserted_at,
           CASE WHEN i.policy_id IS NOT NULL THEN TIMESTAMP '2026-04-16 01:00:00' ELSE f.updated_at END AS updated_at
    FROM policy_fact f
    LEFT JOIN incoming i ON i.policy_id = f.policy_id
    UNION ALL
    SELECT i.policy_id, i.premium, i.contract_date, i.agent_id, i.product_code, i.status,
           TIMESTAMP '2026-04-16 01:00:00' AS inserted_at,
           CAST(NULL AS TIMESTAMP) AS updated_at
    FROM incoming i
    WHERE NOT EXISTS (SELECT 1 FROM policy_fact f WHERE f.policy_id = i.policy_id)
),
s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
)
SELECT 'POLICY_FACT' AS fact_name, policy_id AS record_id, policy_id, premium, contract_date, agent_id, product_code,
       status, NULL AS cover_code, NULL AS sum_insured, inserted_at, updated_at
FROM policy_rows
UNION ALL
SELECT 'COVER_FACT', cover_id, policy_id, NULL, NULL, NULL, NULL, NULL, cover_code, sum_insured,
       TIMESTAMP '2026-04-16 01:00:00', NULL
FROM policy_covers
WHERE (changed_at >= (SELECT last_success_run - INTERVAL 15 MINUTE FROM s) AND changed_at < TIMESTAMP '2026-04-16 01:00:00')
   OR cover_id IN (SELECT record_id FROM refresh_queue
                   WHERE status = 'PENDING' AND batch_name = 'BATCH_COV' AND table_source = 'POLICY_COVERS')
