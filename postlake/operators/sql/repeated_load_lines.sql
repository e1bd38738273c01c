SELECT load_id, row_no, count(*) AS copies FROM load_rows GROUP BY ALL HAVING count(*) > 1
