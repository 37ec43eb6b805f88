-- Common tables: typed configuration, each scorecard's workbooks, and the routed requests.
weights AS ({{config_weights_load}}),
bands AS ({{config_bands_load}}),
known_metrics(tree_name, names) AS (VALUES
    ('revenue', [
        'order_revenue', 'costs_of_goods', 'total_costs', 'order_outbound_cost', 'order_discount',
        'order_refund', 'order_total_shipping_costs', 'order_shipping_price',
        'order_refund_shipping_costs', 'item_quantity', 'item_quantity_with_revenue', 'num_orders',
        'num_orders_with_revenue', 'aov', 'average_items_per_order', 'discount_rate',
        'no_charge_ratio']),
    ('marketing', [
        'order_revenue', 'new_customers_revenue', 'marketing_spend', 'new_customers',
        'new_customers_subscribers', 'marketing_clicks', 'marketing_impressions', 'visits',
        'total_purchasers', 'mer', 'cpa', 'marketing_spend_ratio', 'roas', 'cvr', 'cpm', 'cpc',
        'cts']),
    ('cohort', [
        'clients_of_cohort', 'revenue', 'marketing_spend', 'cohort_size', 'cohort_subscribers',
        'cohort_one_off', 'cohort_initial_revenue', 'cohort_supplemental_revenue',
        'cohort_total_supplemental_orders', 'cohort_total_marketing_spend', 'cohort_ltr',
        'cohort_ltv', 'cohort_total_AOV', 'cohort_supp_AOV', 'cohort_repur_rate',
        'customer_order_number'])
),
workbooks AS (
    SELECT tree_name, url, is_live,
           CASE
               WHEN names IS NULL THEN 'unknown_tree'
               WHEN url IN (SELECT url FROM weights WHERE problem IS NOT NULL)
                 OR url IN (SELECT url FROM bands WHERE problem IS NOT NULL)
                 OR EXISTS (
                     SELECT 1 FROM weights w
                     WHERE w.url = r.url AND tab = 'variable_rankings'
                       AND NOT list_contains(names, column_name)
                 ) THEN 'bad_config'
           END AS problem
    FROM (
        SELECT super_agent AS tree_name, url,
               row_number() OVER (PARTITION BY super_agent ORDER BY min(route_id)) = 1 AS is_live
        FROM scorecard_routes GROUP BY super_agent, url
    ) r LEFT JOIN known_metrics USING (tree_name)
),
live AS (SELECT tree_name, url FROM workbooks WHERE is_live AND problem IS NULL),
routed AS (
    WITH cells AS (SELECT input_date AS raw_text FROM run_requests)
    SELECT q.*, d.day AS as_of, w.url,
           coalesce(len(filters) > 0, false) AND q.tree_name != 'cohort' AS filtered,
           CASE
               WHEN w.url IS NULL THEN 'no_route'
               WHEN w.problem IS NOT NULL THEN w.problem
               WHEN filtered AND len(filters) > len([
                   e FOR e IN filters IF e.column_name IN ('storefront', 'country', 'product_line')
               ]) THEN 'bad_filter'
               WHEN d.day IS NULL THEN 'bad_date'
               ELSE 'accepted'
           END AS status
    FROM run_requests q
    JOIN ({{cell_dates}}) d ON d.raw_text = q.input_date
    LEFT JOIN workbooks w ON w.tree_name = q.tree_name AND w.is_live
),
requested AS (
    SELECT DISTINCT tree_name, client_id, as_of, url FROM routed
    WHERE status = 'accepted' AND NOT filtered
)
