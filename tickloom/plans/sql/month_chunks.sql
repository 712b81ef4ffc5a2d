WITH RECURSIVE requests AS (
    SELECT *, to_months(CASE WHEN chunk_months >= 1 THEN chunk_months ELSE 1 END) AS span
    FROM baskets
    WHERE end_date > start_date
), chunks AS (
    SELECT basket_id, 1 AS chunk_no, start_date AS chunk_start,
           least((start_date + span)::DATE, end_date) AS chunk_end
    FROM requests
    UNION ALL
    SELECT basket_id, chunk_no + 1, chunk_end, least((chunk_end + span)::DATE, end_date)
    FROM chunks JOIN requests USING (basket_id)
    WHERE chunk_end < end_date
)
SELECT * FROM chunks
