WITH {{routing_tables}}
SELECT request_id, client_id, tree_name, as_of, url, filtered, status FROM routed
