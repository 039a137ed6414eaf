-- Each campaign's treated against its control members over the 90 days after their assignment.
WITH outcomes AS (
    SELECT campaign, is_control, came_back, revenue, reached, cost
    FROM campaign_members AS m,
        LATERAL (
            SELECT count(*) > 0 AS came_back, coalesce(sum(order_amount), 0) AS revenue
            FROM followup_orders AS o
            WHERE o.customer_id = m.customer_id AND order_date - assigned_on BETWEEN 1 AND 90
        ),
        LATERAL (
            SELECT count(*) > 0 AS reached, coalesce(sum(c.cost), 0) AS cost
            FROM campaign_contacts AS c
            WHERE c.customer_id = m.customer_id AND contacted_on - assigned_on BETWEEN 0 AND 90
        )
    WHERE assigned_on IS NOT NULL AND is_control IS NOT NULL
),
arms AS (
    SELECT campaign, is_control, count(*) AS n, count(*) FILTER (reached) AS reached,
        (sum(revenue) * 100)::BIGINT AS cents,
        ((20000 * count(*) FILTER (came_back) + n) // (2 * n) * 0.01)::DECIMAL(20, 2) AS returned,
        (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(20, 2) AS rounded,
        avg(revenue) AS mean, avg(cost) AS mean_cost, var_samp(revenue) / n AS variance
    FROM outcomes
    GROUP BY campaign, is_control
)
SELECT coalesce(t.campaign, c.campaign) AS campaign,
    coalesce(t.n, 0) AS treated_customers, coalesce(t.reached, 0) AS treated_reached,
    t.returned AS treated_return_percent, t.rounded AS treated_avg_revenue,
    coalesce(c.n, 0) AS control_customers, coalesce(c.reached, 0) AS control_reached,
    c.returned AS control_return_percent, c.rounded AS control_avg_revenue,
    t.mean - c.mean AS gain_per_customer,
    sqrt(t.variance + c.variance) AS standard_error,
    t.mean - c.mean - (t.mean_cost - c.mean_cost) AS net_gain_per_customer
FROM (FROM arms WHERE NOT is_control) AS t
FULL JOIN (FROM arms WHERE is_control) AS c ON t.campaign IS NOT DISTINCT FROM c.campaign
