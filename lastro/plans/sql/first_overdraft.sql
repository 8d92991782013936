-- uses: statements
SELECT id_recebivel, valor_original, event_id, tipo_evento, event_time, balance_after,
       count(*) OVER receivable - seq AS later_operations,
       arg_max(balance_after, seq) OVER receivable AS final_balance
FROM statements
WHERE valor_original IS NOT NULL
WINDOW receivable AS (PARTITION BY id_recebivel)
QUALIFY seq = min(seq) FILTER (balance_after < 0) OVER receivable
