-- Each landed page as a file: its path, run, page and UTF-8 size.
SELECT path, run_id, page, CAST(octet_length(encode(body)) AS BIGINT) AS n_bytes FROM landed_pages
