-- Delivered, dated and reviewed orders with their timeliness group.
-- uses: order_details
SELECT
    *,
    ['early', 'on estimated date', '1-3 days late', '4-7 days late', '8+ days late'][
        1 + len(list_filter([0, 1, 4, 8], lambda first_day: deviation >= first_day))
    ] AS delivery_group
FROM order_details WHERE deviation IS NOT NULL AND reviews > 0
