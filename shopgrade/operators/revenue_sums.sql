-- The sums of the thirteen revenue measures.
sum(COLUMNS('^(order_(revenue|discount|refund)|.*cost.*|.*price)$'))::DECIMAL(28, 4),
sum(COLUMNS('^(item_quantity|num_orders)'))::BIGINT
