-- uses: decoded
SELECT topic, id_recebivel, id_pagamento, tipo_evento, valor_original, data_vencimento
FROM decoded WHERE accepted AND topic = 'recebiveis-agendados'
UNION ALL BY NAME
SELECT topic, id_recebivel, id_pagamento, tipo_evento, id_cancelamento, valor_cancelado
FROM decoded WHERE accepted AND topic = 'recebiveis-cancelados'
UNION ALL BY NAME
SELECT topic, id_recebivel, id_pagamento, tipo_evento, id_negociacao, valor_negociado
FROM decoded WHERE accepted AND topic = 'recebiveis-negociados'
