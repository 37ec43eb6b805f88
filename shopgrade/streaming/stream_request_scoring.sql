WITH {{requested_scorecards}}
SELECT tree_name, client_id, as_of, score, detail_rows, count(*) AS requests,
       min(request_id) AS first_request_id, max(requested_at) AS last_requested_at
FROM scores JOIN routed USING (tree_name, client_id, as_of)
WHERE status = 'accepted' AND NOT filtered
GROUP BY ALL
