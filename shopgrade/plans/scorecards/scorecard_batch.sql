WITH {{requested_scorecards}}
SELECT tree_name, client_id, as_of, score, detail_rows,
       (SELECT count(*) FROM run_windows w WHERE w.run_id = scores.run_id) AS windows
FROM scores
