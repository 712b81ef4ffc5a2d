SELECT * FROM synchronize_minutes JOIN assign_bar_ids USING (basket_id, timestamp)
