WITH curves AS (SELECT *, struct_pack(ensemble_id, strategy) AS curve FROM usable_points)
SELECT curve.ensemble_id, curve.strategy, * EXCLUDE (curve) FROM ($performance_formulas)
