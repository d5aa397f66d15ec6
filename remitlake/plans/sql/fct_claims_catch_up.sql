SELECT * FROM fct_claims
