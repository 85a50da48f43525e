WITH failed AS (
    SELECT legal_entity_id, 'rejection' AS stage, rejected_reason AS reason
    FROM messages
    WHERE message_state = 'REJECTED'
    UNION ALL
    SELECT m.legal_entity_id, 'delivery', a.response
    FROM deliveries d
    JOIN messages m ON m.id = d.document_id
    LEFT JOIN @latest_per_key a ON a.delivery_id = d.id
    WHERE NOT d.delivered
),
counted AS (
    SELECT legal_entity_id, stage, coalesce(nullif(reason, ''), '(none)') AS reason,
           count(*) AS failures
    FROM failed
    WHERE legal_entity_id IS NOT NULL
    GROUP BY ALL
)
SELECT legal_entity_id, stage,
       row_number() OVER (PARTITION BY legal_entity_id, stage ORDER BY failures DESC, reason)::INT
           AS "position",
       reason, failures,
       failures / sum(failures) OVER (PARTITION BY legal_entity_id, stage) AS share
FROM counted
QUALIFY "position" <= 5
