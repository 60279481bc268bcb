"""Expected results on the edge-case tables for plans with a fixed output, computed in plain Python."""

import math
from collections import Counter, defaultdict, namedtuple
from datetime import date, timedelta
from itertools import combinations
from statistics import fmean

from basketcover.sources.tables import SCHEMAS
from tests import naive
from tests.odd_tables import build_edge_case_rows

TABLES = build_edge_case_rows()
EXPECTED_RESULTS = {}

Invoice = namedtuple(
    "Invoice", [field.split()[0] for field in SCHEMAS["invoice_lines"].split(",")]
)


def result(function):
    EXPECTED_RESULTS[function.__name__] = function
    return function


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def filter_valid_points(rows, dimension):
    return {
        point_id: tuple(coords)
        for point_id, coords in rows
        if len(coords or ()) == dimension
        and all(x is not None and math.isfinite(x) for x in coords)
    }


def parse_points(lines):
    """Parse ``(line_number, text)`` pairs into valid points keyed by line number."""
    numeric = [
        (n, list(map(float, line.split(",")))) for n, line in lines if is_numeric(line)
    ]
    return filter_valid_points(numeric, len(numeric[0][1])) if numeric else {}


def is_numeric(line):
    return bool(line.strip()) and set(line) <= set("0123456789.,e-")


def layout(name, dimension=2):
    return filter_valid_points(
        [
            (n, coords)
            for n, layout_name, coords in TABLES["center_layouts"]
            if layout_name == name
        ],
        dimension,
    )


def get_distinct_customers(rows):
    return {row.customer_id for row in rows}


def group_by_product(rows):
    return group_by(rows, lambda row: row.product_id)


def rank_products(rows):
    counts = [
        (product, len(get_distinct_customers(group)))
        for product, group in group_by_product(rows).items()
    ]
    return sorted(counts, key=lambda entry: (-entry[1], entry[0]))


def month_of(row):
    return row.invoice_ts.date().replace(day=1)


def week_of(row):
    return row.invoice_ts.date() - timedelta(row.invoice_ts.weekday())


def centroid(points, point_ids):
    return list(map(fmean, zip(*(points[point_id] for point_id in point_ids))))


def find_neighbours(points, coords, radius):
    return {
        point_id
        for point_id, other in points.items()
        if naive.distance(coords, other) <= radius
    }


INVOICES = [Invoice(*row) for row in TABLES["invoice_lines"]]
COMPLETE_INVOICES = [
    r for r in INVOICES if None not in (r.product_id, r.customer_id, r.quantity)
]
PURCHASES = [row for row in COMPLETE_INVOICES if row.quantity > 0]
DATED_PURCHASES = [row for row in PURCHASES if row.invoice_ts]
PICKUPS = filter_valid_points([row[:2] for row in TABLES["pickups"]], 2)
FEATURE_POINTS = filter_valid_points(TABLES["feature_points"], 8)
LAYOUTS = {name: layout(name) for name in ("current", "proposed", "minimal", "stands")}
WEIGHTS = {n: w for n, _, _, w in TABLES["weighted_points"] if w is not None and w >= 0}
WEIGHTED_SETS = {
    set_id: filter_valid_points(
        [(n, coords) for n, _, coords, _ in rows if n in WEIGHTS], 3
    )
    for set_id, rows in group_by(TABLES["weighted_points"], lambda row: row[1]).items()
}


@result
def product_customer_pairs():
    for pair, rows in group_by(
        PURCHASES, lambda row: (row.product_id, row.customer_id)
    ).items():
        yield *pair, len(rows), min(
            (r.invoice_ts for r in rows if r.invoice_ts), default=None
        )


@result
def popularity_by_country():
    countries = {
        **group_by(PURCHASES, lambda row: row.country),
        "all": PURCHASES,
        None: [],
    }
    return [
        (country, *entry)
        for country, rows in countries.items()
        for entry in rank_products(rows)
    ]


@result
def top_products_per_country():
    for country, rows in {
        **group_by(PURCHASES, lambda row: row.country),
        None: [],
    }.items():
        for rank, (product, count) in enumerate(rank_products(rows)[:5], 1):
            yield country, rank, product, count, count / len(
                get_distinct_customers(rows)
            )


@result
def country_purchase_summary():
    for country, rows in group_by(INVOICES, lambda row: row.country).items():
        purchases, n_returns = [r for r in rows if r in PURCHASES], sum(
            (r.quantity or 0) < 0 for r in rows
        )
        distinct_counts = (
            sum(n for _, n in rank_products(purchases)),
            len(rank_products(purchases)),
            len(get_distinct_customers(purchases)),
        )
        yield country, len(rows), n_returns, len(purchases), len(
            rows
        ) - n_returns - len(purchases), *distinct_counts


@result
def popularity_distribution():
    counts = [count for _, count in rank_products(PURCHASES)]
    for popularity in set(counts):
        at_or_above = [count for count in counts if count >= popularity]
        yield popularity, counts.count(popularity), len(at_or_above), sum(
            at_or_above
        ) / sum(counts)


@result
def popularity_catalog():
    for product, rows in group_by_product(PURCHASES).items():
        description_counts, count = Counter(
            r.description for r in rows if r.description
        ), len(get_distinct_customers(rows))
        rank = 1 + sum(other > count for _, other in rank_products(PURCHASES))
        line_totals = [
            r.quantity * r.unit_price
            for r in rows
            if 0 < (r.unit_price or 0) < math.inf
        ]
        top_description = max(
            sorted(description_counts), key=description_counts.get, default=None
        )
        yield product, top_description, count, rank, sum(
            row.quantity for row in rows
        ), math.fsum(line_totals)


@result
def net_popularity():
    for product, rows in group_by_product(COMPLETE_INVOICES).items():
        per_customer = group_by(rows, lambda row: row.customer_id).values()
        if buyer_quantities := [
            q for group in per_customer if max(q := [row.quantity for row in group]) > 0
        ]:
            n_returners = sum(min(q) < 0 for q in buyer_quantities)
            n_net_buyers = sum(sum(q) > 0 for q in buyer_quantities)
            yield product, len(buyer_quantities), n_returners, n_net_buyers


@result
def returns_to_purchases():
    dated_rows = [row for row in COMPLETE_INVOICES if row.invoice_ts]
    for pair, rows in group_by(
        dated_rows, lambda row: (row.product_id, row.customer_id)
    ).items():
        returns = [row for row in rows if row.quantity < 0]
        for return_ts, return_rows in group_by(
            returns, lambda row: row.invoice_ts
        ).items():
            history = [row for row in rows if row.invoice_ts <= return_ts]
            purchases = [row for row in history if row.quantity > 0]
            returned_qty, purchased_qty, balance = (
                sum(r.quantity for r in x) for x in (return_rows, purchases, history)
            )
            last_purchase_ts = max((row.invoice_ts for row in purchases), default=None)
            yield *pair, return_ts, -returned_qty, last_purchase_ts, purchased_qty, balance < 0


@result
def monthly_top_products():
    months = group_by(DATED_PURCHASES, month_of)
    for month, rows in months.items():
        previous_ranking = rank_products(
            months.get((month - timedelta(1)).replace(day=1), [])
        )
        previous_ranks = {
            product: rank for rank, (product, _) in enumerate(previous_ranking, 1)
        }
        for rank, (product, count) in enumerate(rank_products(rows)[:5], 1):
            yield month, rank, product, count, previous_ranks.get(product)


@result
def rolling_popularity():
    for product, rows in group_by_product(DATED_PURCHASES).items():
        for week, week_rows in group_by(rows, week_of).items():
            window_rows = [row for row in rows if 0 <= (week - week_of(row)).days <= 21]
            yield product, week, len(get_distinct_customers(week_rows)), len(
                get_distinct_customers(window_rows)
            )


@result
def popularity_growth():
    for product, rows in group_by_product(DATED_PURCHASES).items():
        for month, month_rows in group_by(rows, month_of).items():
            current = get_distinct_customers(month_rows)
            prior = get_distinct_customers(row for row in rows if month_of(row) < month)
            yield product, month, len(current - prior), len(current & prior), len(
                current | prior
            )


@result
def popularity_export_rollback():
    for product, rows in group_by_product(PURCHASES).items():
        retained = [
            r
            for r in rows
            if not date(2023, 11, 27) <= r.export_date <= date(2023, 12, 3)
        ]
        yield product, len(get_distinct_customers(rows)), len(
            get_distinct_customers(rows) - get_distinct_customers(retained)
        ), len(get_distinct_customers(retained))


@result
def assortment_cover():
    customers_by_product = {
        product: get_distinct_customers(rows)
        for product, rows in group_by_product(PURCHASES).items()
    }
    n_covered = 0
    for order, (product, gain) in enumerate(
        naive.max_coverage(customers_by_product, 10), 1
    ):
        yield order, product, gain, (n_covered := n_covered + gain), n_covered / len(
            get_distinct_customers(PURCHASES)
        )


@result
def frequent_itemsets():
    rows = [r for r in INVOICES if None not in r[:2] and (r.quantity or 0) > 0]
    baskets = [
        sorted(group_by_product(group))
        for group in group_by(rows, lambda row: row[0]).values()
    ]
    counts = Counter(
        s for b in baskets for n in range(2, len(b) + 1) for s in combinations(b, n)
    )
    return [(list(s), len(s), n, n / len(baskets)) for s, n in counts.items() if n >= 5]


@result
def product_season_representatives():
    profiles = {}
    for product, rows in group_by_product(DATED_PURCHASES).items():
        counts = [
            len(get_distinct_customers(r for r in rows if r.invoice_ts.month == m))
            for m in range(1, 13)
        ]
        if sum(counts) >= 20:
            profiles[product] = [count / sum(counts) for count in counts]
    return [
        (n, p, profiles[p], weight)
        for n, p, _, weight in naive.farthest_first_traversal(profiles, 8)
    ]


@result
def center_loads():
    for name, centers in LAYOUTS.items():
        clusters = group_by(
            naive.rank_by_distance(PICKUPS, centers), lambda row: row[1]
        )
        for center in centers:
            yield name, center, len(clusters[center]), max(
                (r[2] for r in clusters[center]), default=None
            )


@result
def trimmed_radius():
    for name, centers in LAYOUTS.items():
        for z in (0, 10, 100, 1000):
            yield name, z, len(PICKUPS), naive.objective(PICKUPS, centers, z)


@result
def uncovered_points():
    return [
        (n, *coords)
        for n, coords in PICKUPS.items()
        if not find_neighbours(LAYOUTS["stands"], coords, 0.01)
    ]


@result
def layout_coverage():
    for name, centers in LAYOUTS.items():
        for radius_milli in (5, 10, 20, 50):
            center_counts = [
                len(find_neighbours(centers, coords, radius_milli / 1000))
                for coords in PICKUPS.values()
            ]
            yield name, radius_milli, sum(n > 0 for n in center_counts), sum(
                n > 1 for n in center_counts
            ), center_counts.count(0)


@result
def layout_reassignment():
    layouts = LAYOUTS["current"], LAYOUTS["proposed"]
    reassignments = [
        list(
            zip(
                *(
                    naive.find_nearest_center(coords, layout_centers)
                    for layout_centers in layouts
                )
            )
        )
        for coords in PICKUPS.values()
    ]
    for center_ids, group in group_by(
        reassignments, lambda reassignment: reassignment[1]
    ).items():
        yield *center_ids, len(group), *map(
            fmean, zip(*(distances for distances, _ in group))
        )


@result
def cluster_profiles():
    ranking = naive.rank_by_distance(
        FEATURE_POINTS, prototypes := layout("prototypes", 8)
    )
    for center in prototypes:
        distances = {
            point_id: dist
            for point_id, nearest_id, dist in ranking[50:]
            if nearest_id == center
        }
        stats = distances and (
            max(distances.values()),
            fmean(distances.values()),
            centroid(FEATURE_POINTS, distances),
        )
        n_outliers = sum(nearest_id == center for _, nearest_id, _ in ranking[:50])
        yield center, len(distances), n_outliers, *(stats or [None] * 3)


@result
def site_selection():
    pickups_by_site = {
        site: find_neighbours(PICKUPS, coords, 0.01)
        for site, coords in LAYOUTS["stands"].items()
    }
    n_uncovered = len(PICKUPS)
    for order, (site, gain) in enumerate(naive.max_coverage(pickups_by_site, 10), 1):
        yield order, site, gain, (n_uncovered := n_uncovered - gain)


@result
def trimmed_kmeans():
    centers = LAYOUTS["proposed"]
    for _ in range(5):
        clusters = group_by(
            naive.rank_by_distance(PICKUPS, centers)[100:], lambda row: row[1]
        )
        centers = {
            c: centroid(PICKUPS, [r[0] for r in clusters[c]]) or centers[c]
            for c in centers
        }
    return [
        (center, *coords, len(clusters[center])) for center, coords in centers.items()
    ]


@result
def isolated_points():
    all_coords = PICKUPS.values()
    knn_distances = {
        n: sorted(naive.distance(coords, other) for other in all_coords)[5]
        for n, coords in PICKUPS.items()
    }
    return sorted(knn_distances.items(), key=lambda entry: (-entry[1], entry[0]))[:100]


@result
def radius_components():
    edges = [
        (a, b)
        for a, coords in PICKUPS.items()
        for b in find_neighbours(PICKUPS, coords, 0.00025)
    ]
    return [
        (n, min(component), len(component))
        for n, component in naive.components(PICKUPS, edges).items()
    ]


@result
def greedy_cover():
    centers = naive.greedy_cover(
        PICKUPS, dict.fromkeys(PICKUPS, 1), 10, 0.00105, 3 * 0.00105
    )
    return [(order, *center) for order, center in enumerate(centers, 1)]


@result
def farthest_first_centers():
    return [center[:3] for center in naive.farthest_first_traversal(FEATURE_POINTS, 20)]


@result
def weighted_coreset():
    for partition_id, point_ids in sorted(
        group_by(FEATURE_POINTS, lambda point_id: point_id % 32).items()
    ):
        for order, point_id, _, weight in naive.farthest_first_traversal(
            naive.select_points(FEATURE_POINTS, point_ids), 61
        ):
            yield partition_id, order, point_id, FEATURE_POINTS[point_id], weight


@result
def two_round_centers():
    _, _, point_ids, coords, weights = (
        dict(enumerate(column)) for column in zip(*weighted_coreset())
    )
    trace = naive.radius_search(coords, weights, 10, 50, alpha=2, positive_start=True)
    for order, (row, _, covered, _) in enumerate(trace[-1][1], 1):
        yield order, point_ids[row], covered, trace[-1][0], len(trace)


def iter_weighted_search_traces(alpha):
    for set_id, points in WEIGHTED_SETS.items():
        if points:
            yield set_id, naive.radius_search(
                points, naive.select_points(WEIGHTS, points), 3, 10, alpha
            )


@result
def radius_search_trace():
    for set_id, trace in iter_weighted_search_traces(alpha=0):
        for guess_no, (radius, centers, uncovered) in enumerate(trace, 1):
            yield set_id, guess_no, radius, len(centers), uncovered


@result
def weighted_kcenter_outliers():
    for set_id, (*_, (radius, centers, _)) in iter_weighted_search_traces(alpha=2):
        for order, (point_id, _, covered, _) in enumerate(centers, 1):
            yield set_id, order, point_id, covered, radius


@result
def weighted_set_objectives():
    for set_id, rows in group_by(
        weighted_kcenter_outliers(), lambda row: row[0]
    ).items():
        points = WEIGHTED_SETS[set_id]
        ranking = naive.rank_by_distance(
            points, naive.select_points(points, [row[2] for row in rows])
        )
        outlier_weights = {
            radius: sum(WEIGHTS[n] for n, _, dist in ranking if dist > radius)
            for *_, radius in ranking
        }
        total_weight = sum(WEIGHTS[point_id] for point_id in points)
        min_feasible = min(entry for entry in outlier_weights.items() if entry[1] <= 10)
        yield set_id, total_weight, len(rows), *(
            min_feasible if total_weight > 10 else (None, None)
        )


def run_reference_search(points, k, z):
    trace = naive.radius_search(points, dict.fromkeys(points, 1), k, z)
    centers = naive.select_points(points, [center[0] for center in trace[-1][1]])
    search_stats = len(points), trace[0][0], trace[-1][0], len(trace)
    return trace[-1][1], search_stats, naive.objective(points, centers, z)


@result
def large_set_kcenter_outliers():
    centers, search_stats, objective = run_reference_search(PICKUPS, 10, 100)
    return [
        (n, center[0], center[2], *search_stats, objective)
        for n, center in enumerate(centers, 1)
    ]


@result
def kcenter_outliers_job():
    for file_name, content in TABLES["point_files"]:
        if points := parse_points(enumerate(content.splitlines())):
            centers, search_stats, objective = run_reference_search(points, 3, 3)
            yield file_name, *search_stats, len(centers), objective
