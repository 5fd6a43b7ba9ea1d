SELECT case_number, count(*) AS id_count, list_sort(list(id)) AS ids
FROM (SELECT DISTINCT case_number, id FROM incidents WHERE case_number IS NOT NULL) pairs
GROUP BY case_number
HAVING count(*) >= 2
