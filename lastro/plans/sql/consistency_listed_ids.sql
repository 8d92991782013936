-- uses: checks
SELECT r.id_recebivel, c.id_recebivel IS NOT NULL AS document_exists,
       (SELECT count(*)::INTEGER FROM event_store s WHERE s.id_recebivel = r.id_recebivel) AS store_events,
       coalesce(c.errors, ['no_document']) AS errors
FROM (SELECT DISTINCT id_recebivel FROM lookup_requests WHERE id_recebivel IS NOT NULL) r
LEFT JOIN checks c ON c.id_recebivel = r.id_recebivel
WHERE c.errors IS NULL OR len(c.errors) > 0
