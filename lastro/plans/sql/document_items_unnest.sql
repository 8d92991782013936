-- uses: entries
SELECT id_recebivel, tipo_evento, entry_no, id_pagamento, codigo_produto, operation_id, operation_date,
       amount, motivo
FROM entries
