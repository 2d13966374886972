-- The policy fact after a night that also loads the policies every window missed.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA')
    QUALIFY row_number() OVER (ORDER BY updated_at DESC, run_id DESC, seq DESC) = 1
),
missed AS (
    SELECT DISTINCT policy_id FROM (
        WITH h AS (SELECT DISTINCT * FROM hwm_control WHERE process_name = 'POLICY_DELTA'),
        opened AS (
            SELECT run_id, updated_at AS opened_at, last_success_run - INTERVAL 15 MINUTE AS window_from
            FROM h WHERE process_status = 'IN_PROGRESS'
            QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY updated_at, last_success_run) = 1
        ),
        closed AS (SELECT run_id, max(target_run) AS window_to FROM h WHERE process_status = 'COMPLETED' GROUP BY run_id),
        runs AS (SELECT o.run_id, o.window_from, c.window_to, o.opened_at FROM opened o JOIN closed c USING (run_id)),
        c AS (SELECT DISTINCT change_id, policy_id, changed_at, ingested_at FROM policy_changes WHERE changed_at IS NOT NULL),
        m AS (
            SELECT c.change_id,
                   min(CASE WHEN c.ingested_at <= r.opened_at THEN r.run_id END) AS picked_by,
                   min(r.run_id) AS first_run
            FROM c JOIN runs r ON c.changed_at >= r.window_from AND c.changed_at < r.window_to
            GROUP BY c.change_id
        ),
        b AS (SELECT min(window_from) AS first_from, max(window_to) AS last_to FROM runs),
        x AS (
            SELECT c.*, m.picked_by, m.first_run,
                   CASE WHEN m.picked_by IS NOT NULL THEN 'PICKED'
                        WHEN c.changed_at >= b.last_to - INTERVAL 15 MINUTE THEN 'NEXT_RUN'
                        WHEN c.changed_at < b.first_from THEN 'BEFORE_HISTORY'
                        ELSE 'MISSED' END AS outcome
            FROM c LEFT JOIN m USING (change_id), b
        )
        SELECT change_id, policy_id, changed_at, ingested_at, outcome,
               CASE WHEN outcome IN ('PICKED', 'MISSED') THEN coalesce(picked_by, first_run) END AS run_id
        FROM x
    ) WHERE outcome = 'MISSED'
),
hits AS (  -- one row per run and key it loads
    SELECT policy_id, TIMESTAMP '2026-04-16 01:00:00' AS stamp FROM policies
    WHERE (changed_at >= (SELECT last_success_run - INTERVAL 15 MINUTE FROM s) AND changed_at < TIMESTAMP '2026-04-16 01:00:00')
       OR policy_id IN (SELECT record_id FROM refresh_queue WHERE status = 'PENDING' AND batch_name = 'BATCH_POL' AND table_source = 'POLICIES')
       OR policy_id IN (
           SELECT policy_id FROM missed
           EXCEPT SELECT record_id FROM refresh_queue WHERE status = 'PENDING' AND table_source = 'POLICIES'
       )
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
