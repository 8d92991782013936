-- uses: checks
WITH counted AS (
    SELECT rule_name, (SELECT count(*) FROM checks) AS documents,
           (SELECT count(*) FROM checks
            WHERE list_contains(errors, rule_name) OR (rule_name = 'any' AND len(errors) > 0)) AS failed
    FROM unnest(['no_events', 'event_count', 'cancel_count', 'negotiation_count', 'original_value',
                 'cancel_total', 'negotiation_total', 'cancel_list', 'negotiation_list', 'any']) rules(rule_name)
)
SELECT *, (documents - failed) / nullif(documents, 0) AS success_rate,
       success_rate >= 0.95 AS meets_local, success_rate >= 0.99 AS meets_production
FROM counted
