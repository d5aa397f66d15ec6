SELECT * FROM fct_denials
