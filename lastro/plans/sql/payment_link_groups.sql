WITH RECURSIVE pairs AS (
    SELECT DISTINCT id_recebivel, id_pagamento
    FROM receivable_events WHERE id_recebivel <> '' AND id_pagamento <> ''
), links AS (
    SELECT DISTINCT a.id_pagamento AS here, b.id_pagamento AS there
    FROM pairs a JOIN pairs b USING (id_recebivel)
), reach AS (
    SELECT here, there FROM links
    UNION
    SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there
), grouped AS (
    SELECT here AS id_pagamento, min(there) AS group_id FROM reach GROUP BY here
), sizes AS (
    SELECT group_id, count(DISTINCT id_pagamento) AS group_payments,
           count(DISTINCT id_recebivel) AS group_receivables
    FROM grouped JOIN pairs USING (id_pagamento)
    GROUP BY group_id
)
SELECT id_pagamento, group_id, group_payments, group_receivables FROM grouped JOIN sizes USING (group_id)
