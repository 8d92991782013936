-- uses: statements
SELECT * EXCLUDE (valor_original) FROM statements
