SELECT * FROM lifecycle_docs ORDER BY id_recebivel LIMIT 10
