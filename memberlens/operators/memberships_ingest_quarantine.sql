-- Membership rows rejected at load, with the first rule they break.
SELECT * FROM (
    SELECT m.*,
           CASE WHEN m.ticket_key IS NULL THEN 'null_ticket'
                WHEN NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_key = m.location_key) THEN 'unknown_location'
                WHEN m.termination_date < m.join_date THEN 'ends_before_join' END AS reject_reason
    FROM memberships m
) WHERE reject_reason IS NOT NULL
