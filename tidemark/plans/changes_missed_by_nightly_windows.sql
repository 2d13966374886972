-- Every dated change classified against the completed POLICY_DELTA runs' windows.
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
