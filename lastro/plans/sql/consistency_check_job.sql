-- uses: checks
SELECT id_recebivel, if(len(errors) = 0, 'OK', 'ERROR') AS consistency_check, * EXCLUDE (id_recebivel)
FROM checks
