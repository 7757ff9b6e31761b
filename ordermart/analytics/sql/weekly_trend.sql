WITH weeks AS (
    SELECT
        date_trunc('week', purchase_date_id)::DATE AS week_start,
        count(DISTINCT order_id) AS order_count, coalesce(sum(amount), 0) AS revenue
    FROM facts WHERE purchase_date_id IS NOT NULL GROUP BY week_start
)
SELECT
    week_start, isoyear(week_start)::SMALLINT AS iso_year, week(week_start)::SMALLINT AS week,
    order_count, revenue,
    revenue - (SELECT coalesce(sum(revenue), 0) FROM weeks WHERE week_start = this.week_start - 7)
        AS revenue_change,
    (SELECT sum(revenue) FROM weeks WHERE this.week_start - week_start BETWEEN 0 AND 21)
        AS revenue_4_weeks
FROM weeks AS this
