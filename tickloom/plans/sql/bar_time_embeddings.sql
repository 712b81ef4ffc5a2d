WITH cells AS (SELECT * FROM assign_bar_ids)
SELECT * FROM ($embedding_formulas)
