SELECT listing_id,
    coalesce((price - avg(price) OVER ()) / nullif(stddev_pop(price) OVER (), 0), 0) AS z_price,
    coalesce((accommodates - avg(accommodates) OVER ())
        / nullif(stddev_pop(accommodates) OVER (), 0), 0) AS z_accommodates,
    coalesce((occupancy_rate - avg(occupancy_rate) OVER ())
        / nullif(stddev_pop(occupancy_rate) OVER (), 0), 0) AS z_occupancy_rate,
    coalesce((estimated_revenue - avg(estimated_revenue) OVER ())
        / nullif(stddev_pop(estimated_revenue) OVER (), 0), 0) AS z_estimated_revenue
FROM complete_cases
