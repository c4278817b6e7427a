-- Pairs labelled two or more times: label counts, agreement and the latest judgement.
WITH p AS (SELECT least(id_a, id_b) AS a, greatest(id_a, id_b) AS b, same, labeled_at, label_id FROM pair_labels)
SELECT a AS id_a, b AS id_b, CAST(count(*) AS BIGINT) AS n_labels, CAST(count(*) FILTER (WHERE same) AS BIGINT) AS n_same,
  bool_and(same) OR NOT bool_or(same) AS agree, arg_max(same, (labeled_at, label_id)) AS latest_same
FROM p GROUP BY a, b HAVING count(*) >= 2
