-- The policy fact after a night, a seeded run at noon and another night.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
hits AS (  -- one row per run and key it loads
    SELECT policy_id, TIMESTAMP '2026-04-16 01:00:00' AS stamp FROM policies
    WHERE (changed_at >= (SELECT last_success_run - INTERVAL 15 MINUTE FROM s) AND changed_at < TIMESTAMP '2026-04-16 01:00:00')
       OR policy_id IN (SELECT record_id FROM refresh_queue WHERE status = 'PENDING' AND batch_name = 'BATCH_POL' AND table_source = 'POLICIES')
    UNION ALL
    SELECT DISTINCT record_id, TIMESTAMP '2026-04-16 12:00:00' FROM refresh_requests
    WHERE upper(regexp_replace(table_source, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g')) = 'POLICIES'
    UNION ALL
    SELECT policy_id, TIMESTAMP '2026-04-17 01:00:00' AS stamp FROM policies
    WHERE (changed_at >= TIMESTAMP '2026-04-16 00:45:00' AND changed_at < TIMESTAMP '2026-04-17 01:00:00')
),
loaded AS (
    SELECT policy_id, min(stamp) AS first_at, max(stamp) AS last_at, count(*) AS runs
    FROM hits WHERE policy_id IN (SELECT policy_id FROM policies)
    GROUP BY policy_id
)
SELECT coalesce(f.policy_id, l.policy_id) AS policy_id,
       CASE WHEN l.policy_id IS NOT NULL THEN p.premium ELSE f.premium END AS premium,
       CASE WHEN f.policy_id IS NOT NULL THEN f.contract_date ELSE p.contract_date END AS contract_date,
       CASE WHEN l.policy_id IS NOT NULL THEN p.agent_id ELSE f.agent_id END AS agent_id,
       CASE WHEN f.policy_id IS NOT NULL THEN f.product_code ELSE p.product_code END AS product_code,
       CASE WHEN l.policy_id IS NOT NULL THEN p.status ELSE f.status END AS status,
       CASE WHEN f.policy_id IS NOT NULL THEN f.inserted_at ELSE l.first_at END AS inserted_at,
       CASE WHEN f.policy_id IS NULL THEN CASE WHEN l.runs > 1 THEN l.last_at END
            ELSE coalesce(l.last_at, f.updated_at) END AS updated_at
FROM policy_fact f
FULL OUTER JOIN loaded l ON l.policy_id = f.policy_id
LEFT JOIN policies p ON p.policy_id = l.policy_id
