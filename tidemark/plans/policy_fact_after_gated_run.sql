-- The policy fact after the gated nightly run: the nightly result if the gate answers T, else the fact as it is.
WITH gate AS (
WITH d AS (
    SELECT max(CASE WHEN finished_process = 'LEDGER_HOURLY_FEED' THEN finished_at END) AS p,
           max(CASE WHEN finished_process = 'CORE_POLICY_SYNC' THEN finished_at END) AS g,
           max(CASE WHEN finished_process = 'REPORT_BUILD' THEN finished_at END) AS x,
           count(*) AS n
    FROM dependency_log
    WHERE waiting_process = 'NIGHTLY_GATE'
      AND finished_at >= TIMESTAMP '2026-04-15 00:00:00' AND finished_at < TIMESTAMP '2026-04-16 00:00:00'
)
SELECT CASE WHEN p IS NOT NULL AND g IS NOT NULL AND (x IS NULL OR x < g) THEN 'T' ELSE 'N' END AS answer
FROM d
),
nightly AS (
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
)
SELECT n.*, true AS ran FROM nightly n, gate WHERE gate.answer = 'T'
UNION ALL
SELECT f.*, false AS ran FROM policy_fact f, gate WHERE gate.answer <> 'T'
