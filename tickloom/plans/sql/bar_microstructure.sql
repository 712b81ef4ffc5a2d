WITH cells AS (SELECT * FROM bar_cells)
SELECT * FROM ($microstructure_formulas)
