SELECT m.message_id, m.id,
    CASE WHEN p.id IS NULL THEN 'too_late' ELSE 'paired' END AS outcome,
    p.message_id AS corrected_message_id,
    CASE WHEN p.id IS NOT NULL THEN concat_ws(',',
        CASE WHEN m._userid IS DISTINCT FROM p._userid THEN '_userid' END,
        CASE WHEN m._name IS DISTINCT FROM p._name THEN '_name' END,
        CASE WHEN m._date IS DISTINCT FROM p._date THEN '_date' END,
        CASE WHEN m._class IS DISTINCT FROM p._class THEN '_class' END,
        CASE WHEN m._tagbased IS DISTINCT FROM p._tagbased THEN '_tagbased' END
    ) END AS changed_columns
FROM messages m LEFT JOIN messages p ON p.id = m.id AND p.message_id < m.message_id
    AND p.received_at BETWEEN m.received_at - INTERVAL 720 HOURS AND m.received_at
WHERE m.id IS NOT NULL AND (p.id IS NOT NULL OR m.received_at - INTERVAL 720 HOURS > m.date)
QUALIFY row_number() OVER (PARTITION BY m.message_id ORDER BY p.message_id DESC) = 1
