-- Groups of two or more landed files whose non-empty bodies are byte-identical.
SELECT min(path) AS first_path, CAST(count(*) AS BIGINT) AS n_files, list_sort(list(path)) AS paths,
       CAST(count(DISTINCT run_id) AS BIGINT) AS n_runs, CAST(octet_length(encode(body)) AS BIGINT) AS n_bytes
FROM landed_pages WHERE length(body) > 0
GROUP BY body HAVING count(*) >= 2
