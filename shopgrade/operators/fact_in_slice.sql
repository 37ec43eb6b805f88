-- Whether the fact row `f` belongs to the slice `s`.
f.client_id = s.client_id AND f.loaded_at <= s.loaded_until AND coalesce(list_bool_and([
    coalesce(list_contains(e.allowed, CASE e.column_name
        WHEN 'storefront' THEN f.storefront WHEN 'country' THEN f.country ELSE f.product_line
    END), false)
    FOR e IN s.filters
]), true)
