SELECT DISTINCT basket_id, symbol AS tic FROM basket_members
