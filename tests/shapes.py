"""Expected output schemas for plans with no SQL equivalent. Columns before the semicolon form the unique key."""

EXPECTED_SCHEMAS = {
    "approx_popularity": "product_id string; n_purchases bigint, popularity_estimate bigint",
    "heavy_products": "product_id string; rows_estimate bigint, total_rows bigint",
    "popularity_summary_rollup": (
        "product_id string, quarter_start date; n_months int, popularity_estimate bigint"
    ),
    "popularity_forecast": "product_id string; last_popularity bigint, forecast double",
    "assortment_cover": (
        "pick_order int; product_id string, new_customers bigint, reached_customers bigint, "
        "reached_share double"
    ),
    "customer_segments_with_outliers": (
        "customer_id bigint; center_customer_id bigint, distance double, is_outlier boolean"
    ),
    "frequent_itemsets": "products array<string>; n_products int, n_baskets bigint, support double",
    "product_recommendations": "customer_id bigint, offer_rank int; product_id string",
    "product_season_representatives": (
        "pick_order int; product_id string, profile array<double>, n_products bigint"
    ),
    "kcenter_outliers_job": (
        "file_name string; n_points bigint, initial_radius double, final_radius double, "
        "guesses int, n_centers int, objective double"
    ),
    "two_round_kcenter_job": (
        "file_name string; n_points bigint, dimension int, center_ids array<bigint>, "
        "initial_radius double, guesses int, final_radius double, objective double"
    ),
    "approx_trimmed_radius": (
        "layout_name string, outlier_percent int; n_points bigint, z bigint, "
        "objective_estimate double"
    ),
    "capacitated_assignment": (
        "point_id bigint; center_id bigint, distance double, nearest_distance double"
    ),
    "cluster_enclosing_balls": (
        "center_id bigint; n_inliers bigint, radius_before double, ball_center array<double>, "
        "radius_after double"
    ),
    "cluster_silhouettes": "center_id bigint; n_inliers bigint, silhouette_estimate double",
    "site_selection": "pick_order int; center_id bigint, n_covered bigint, n_uncovered bigint",
    "trimmed_kmeans": "center_id bigint; latitude double, longitude double, n_points bigint",
    "approx_ball_weights": "point_id bigint; ball_weight_estimate bigint",
    "approx_nearest_neighbor": "point_id bigint; neighbor_id bigint, distance double",
    "isolated_points": "point_id bigint; isolation double",
    "radius_components": "point_id bigint; component_id bigint, component_size bigint",
    "radius_net": "point_id bigint; center_point_id bigint, distance double",
    "cluster_with_outliers": (
        "point_id bigint; center_point_id bigint, distance double, is_outlier boolean"
    ),
    "coreset_compaction": "point_id bigint; weight bigint, radius double",
    "daily_kcenter_outliers": (
        "pickup_date date; n_points bigint, center_ids array<bigint>, objective double"
    ),
    "farthest_first_centers": "center_order int; point_id bigint, radius double",
    "greedy_cover": (
        "center_order int; point_id bigint, ball_weight bigint, covered_weight bigint, "
        "uncovered_weight bigint"
    ),
    "kcenter_outlier_share": (
        "; n_points bigint, z bigint, center_ids array<bigint>, objective double"
    ),
    "kcenter_settings_sweep": (
        "k int, z int, n_shares int; n_points bigint, coreset_size bigint, "
        "center_ids array<bigint>, objective double"
    ),
    "kmeans_baseline": (
        "cluster_no int; centroid array<double>, n_points bigint, squared_error double, "
        "objective double"
    ),
    "large_set_kcenter_outliers": (
        "center_order int; point_id bigint, covered_weight bigint, n_points bigint, "
        "initial_radius double, final_radius double, guesses int, objective double"
    ),
    "objective_lower_bound": "; n_points bigint, witness_ids array<bigint>, lower_bound double",
    "radius_search_trace": (
        "set_id bigint, guess_no int; radius double, n_centers int, uncovered_weight bigint"
    ),
    "two_round_centers": (
        "center_order int; point_id bigint, covered_weight bigint, final_radius double, "
        "guesses int"
    ),
    "weighted_coreset": (
        "share_no int, pick_order int; point_id bigint, features array<double>, weight bigint"
    ),
    "weighted_kcenter_outliers": (
        "set_id bigint, center_order int; point_id bigint, covered_weight bigint, "
        "final_radius double"
    ),
    "weighted_set_objectives": (
        "set_id bigint; total_weight bigint, n_centers int, objective double, "
        "outlier_weight bigint"
    ),
    "stream_coreset": "point_id bigint; weight bigint, reach double",
    "stream_recent_kcenter": (
        "window_end date; n_points bigint, center_ids array<bigint>, objective double"
    ),
}
