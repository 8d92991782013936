SELECT id_recebivel, id_pagamento, valor_original, valor_disponivel, quantidade_eventos, ultima_atualizacao
FROM lifecycle_docs
WHERE id_recebivel NOT IN (SELECT id_recebivel FROM event_store)
