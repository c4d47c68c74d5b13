"""Sketches against exact counts, and models against baselines on data they have not seen."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from statistics import fmean

import pytest

from backshop.insights.jobs import distinct_buyers_approx, hot_products_approx
from backshop.learning import recommendation
from backshop.learning.jobs import (
    cancellation_risk,
    category_suggestion,
    demand_forecast,
    product_recommendations,
)
from backshop.sources.outputs import Output
from backshop.traffic.jobs import latency_percentiles_approx
from tests.replay.common import WHITE_SPACE, blank, get_complete_records, records
from tests.replay.traffic import get_api_area, deduplicate_requests
from tests.support import Tables, add_rows, assert_same_rows, frame, collect_rows

CUT = datetime(2025, 2, 3, tzinfo=UTC)
FORECAST_START = datetime(2025, 2, 17, tzinfo=UTC)
MODELS = (
    cancellation_risk,
    demand_forecast,
    product_recommendations,
    category_suggestion,
)


def check_buyers(rows, tables):
    category = {row.product_id: row.category for row in tables.products}
    buyers = defaultdict(set)
    for row in get_complete_records(tables, "order.created"):
        buyers[category.get(row.product_id) or "", row.ts.date()].add(row.user_id)
    assert Counter(row[:2] for row in rows) == Counter(buyers.keys())
    for name, day, daily, weekly in rows:
        week = set().union(
            *(buyers.get((name, day - timedelta(days=back)), ()) for back in range(7))
        )
        assert daily == pytest.approx(
            len(buyers[name, day]), rel=0.05
        ) and weekly == pytest.approx(len(week), rel=0.05)


def check_hot_products(rows, tables):
    weeks = defaultdict(Counter)
    for row in records(tables, "order.created"):
        if row.product_id is not None:
            weeks[row.ts.date() - timedelta(days=row.ts.weekday())][row.product_id] += 1
    hot = {
        (week, key)
        for week, counts in weeks.items()
        for key, n in counts.items()
        if n >= 0.01 * counts.total()
    }
    assert hot <= {row[:2] for row in rows}
    for week, product_id, estimate, total in rows:
        assert total == weeks[week].total() and weeks[week][product_id] >= 0.005 * total
        assert abs(estimate - weeks[week][product_id]) <= math.ceil(0.0025 * total)


def check_latency(rows, tables):
    durations = defaultdict(list)
    for request in deduplicate_requests(tables):
        if request.duration_ms is not None:
            durations[get_api_area(request) or "other", request.ts.date()].append(
                request.duration_ms
            )
    assert Counter(row[:2] for row in rows) == Counter(durations.keys())
    for area, day, count, slow, *estimates in rows:
        ordered = sorted(durations[area, day])
        assert (count, slow) == (
            len(ordered),
            sum(duration > 150 for duration in ordered),
        )
        for share, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in [
                d
                for place, d in enumerate(ordered, 1)
                if abs(place - share * count) <= 0.005 * count + 1
            ]


def check_risk(rows, tables):
    risk = dict(rows)
    scored = [order for order in tables.shop_orders if order.created_at >= CUT]
    assert len(rows) == len(scored) and all(
        0 <= risk[order.order_id] <= 1 for order in scored
    )
    share = fmean(
        order.status == "CANCELLED"
        for order in tables.shop_orders
        if order.created_at < CUT
    )

    def area(score):
        cancelled = [score(order) for order in scored if order.status == "CANCELLED"]
        others = [score(order) for order in scored if order.status != "CANCELLED"]
        return fmean((a > b) + (a == b) / 2 for a in cancelled for b in others)

    def error(score):
        return fmean(
            (score(order) - (order.status == "CANCELLED")) ** 2 for order in scored
        )

    return {
        "area under ROC curve": {
            "model": area(lambda o: risk[o.order_id]),
            "quantity": area(lambda o: o.quantity),
        },
        "mean squared error": {
            "model": error(lambda o: risk[o.order_id]),
            "training share": error(lambda o: share),
        },
    }


def check_forecast(rows, tables):
    demand = Counter()
    history = Counter()
    start = FORECAST_START.date()
    for order in tables.shop_orders:
        demand[order.product_id, order.created_at.date()] += max(0, order.quantity)
        history[order.product_id] += max(0, order.quantity) * (
            order.created_at < FORECAST_START
        )
    days = [start + timedelta(days=offset) for offset in range(14)]
    assert_same_rows(
        [row[:3] for row in rows],
        [(key, day, units) for key, units in (+history).items() for day in days],
    )
    assert all(0 <= row[3] < math.inf for row in rows)
    errors = Counter()
    for key, day, _, units in rows:
        repeated = demand[key, start + timedelta(days=(day - start).days % 7 - 7)]
        guesses = {"model": units, "zero": 0.0, "last week": float(repeated)}
        errors.update(
            {
                method: (guess - demand[key, day]) ** 2
                for method, guess in guesses.items()
            }
        )
    return {"summed squared error": errors}


def check_recommendations(rows, tables):
    earlier = defaultdict(set)
    later = defaultdict(set)
    suggested = defaultdict(dict)
    for order in tables.shop_orders:
        if order.status != "CANCELLED":
            (earlier if order.created_at < CUT else later)[order.user_id].add(
                order.product_id
            )
    for user_id, position, product_id in rows:
        suggested[user_id][product_id] = position
    buyers = Counter(product_id for bought in earlier.values() for product_id in bought)
    offered = {row.product_id for row in tables.products if row.visible} & buyers.keys()
    chart = sorted(offered, key=lambda key: (-buyers[key], key))
    hits = defaultdict(list)
    assert suggested.keys() <= earlier.keys()
    for user_id, bought in earlier.items():
        popular = [key for key in chart[: len(bought) + 10] if key not in bought][:10]
        assert sorted(suggested[user_id].values()) == list(range(1, len(popular) + 1))
        assert offered.issuperset(suggested[user_id]) and bought.isdisjoint(
            suggested[user_id]
        )
        if user_id in later:
            hits["model"].append(not later[user_id].isdisjoint(suggested[user_id]))
            hits["most buyers"].append(not later[user_id].isdisjoint(popular))
    return {"hit rate": {method: fmean(outcomes) for method, outcomes in hits.items()}}


def check_categories(rows, tables):
    labels = {
        p.product_id: (
            None if blank(p.category) else p.category.strip(WHITE_SPACE).lower()
        )
        for p in tables.products
    }
    training = {
        key: label for key, label in labels.items() if label and key[-1] not in "0123"
    }
    assert_same_rows(
        [row[:2] for row in rows],
        [item for item in labels.items() if item[0] not in training],
    )
    counts = Counter(training.values())
    assert all(row[2] in counts for row in rows)
    commonest = min(counts, key=lambda label: (-counts[label], label))
    held_out = [row for row in rows if row[1]]
    accuracy = {
        "model": fmean(r[1] == r[2] for r in held_out),
        "commonest label": fmean(r[1] == commonest for r in held_out),
    }
    return {"accuracy": accuracy}


CHECKS = {
    distinct_buyers_approx: check_buyers,
    hot_products_approx: check_hot_products,
    latency_percentiles_approx: check_latency,
    cancellation_risk: check_risk,
    demand_forecast: check_forecast,
    product_recommendations: check_recommendations,
    category_suggestion: check_categories,
}


@pytest.mark.parametrize("job", CHECKS)
def test_on_awkward_rows(job, tight, awkward_dir, side_by_side):
    side_by_side(
        lambda job: CHECKS[job](
            collect_rows(job(tight, awkward_dir)), Tables(awkward_dir)
        )
    )


@pytest.mark.parametrize("job", [job for job in CHECKS if job not in MODELS])
def test_sketches_stay_within_their_error(job, spark, data_dir, side_by_side):
    folder = str(data_dir / "sf0.1")
    side_by_side(
        lambda job: CHECKS[job](collect_rows(job(spark, folder)), Tables(folder))
    )


@pytest.mark.parametrize("job", MODELS)
def test_models_beat_their_baselines_and_report_it_truly(
    job, spark, data_dir, tmp_path_factory, side_by_side
):
    def run(job):
        folder = str(data_dir / "sf0.1")
        output_dir = tmp_path_factory.mktemp(job.__name__)
        measured = CHECKS[job](
            collect_rows(job(spark, folder, output_dir)), Tables(folder)
        )
        return measured, collect_rows(Output(spark, output_dir).read("quality"))

    measured, reported = side_by_side(run)
    assert_same_rows(
        reported,
        [
            (name, *figure)
            for name, figures in measured.items()
            for figure in figures.items()
        ],
    )
    for name, figures in measured.items():
        model = figures.pop("model")
        assert (
            model < min(figures.values())
            if "error" in name
            else model > max(figures.values())
        )
        assert name != "accuracy" or model >= 0.8


@pytest.mark.parametrize("job", MODELS)
def test_held_out_data_cannot_change_a_prediction(
    job, spark, awkward_tables, awkward_dir, tmp_path_factory, side_by_side
):
    def run(job):
        orders, products = awkward_tables["shop_orders"], awkward_tables["products"]
        if job is category_suggestion:
            products = [
                row | {"category": "leak"} if row["product_id"][-1] in "0123" else row
                for row in products
            ]
        else:
            cut, change = (
                (FORECAST_START, {"quantity": 50})
                if job is demand_forecast
                else (CUT, {"status": "CANCELLED"})
            )
            orders = [
                row | change if row["created_at"] >= cut else row for row in orders
            ]
        altered = add_rows(
            tmp_path_factory.mktemp(job.__name__), shop_orders=orders, products=products
        )
        return [
            sorted(collect_rows(job(spark, folder).drop("label")))
            for folder in (awkward_dir, altered)
        ]

    original, altered = side_by_side(run)
    assert original == altered


def test_reading_the_heads_of_the_charts_finds_what_scoring_every_product_finds(spark):
    rng = random.Random(0)
    category = {f"p{number}": f"c{number % 5}" for number in range(80)}
    bought = {
        (f"u{int(rng.paretovariate(0.6))}", f"p{min(rng.sample(range(80), 2))}")
        for _ in range(400)
    }
    buyers = Counter(key for _, key in bought)
    sold = Counter(category[key] for _, key in bought)
    taste = Counter((user, category[key]) for user, key in bought)
    expected = []
    for user in {user for user, _ in bought}:
        weight = {
            name: taste[user, name] / sold[name] + 1 / len(bought) for name in sold
        }
        scores = [
            (-count * weight[category[key]], key)
            for key, count in buyers.items()
            if (user, key) not in bought
        ]
        expected += [
            (user, position, key)
            for position, (_, key) in enumerate(sorted(scores)[:3], 1)
        ]

    products = [(key, name, True) for key, name in category.items()]
    options = recommendation.generate_candidates(
        frame(spark, bought, "user_id string, product_id string"),
        frame(spark, products, "product_id string, category string, visible boolean"),
        count=3,
    )
    assert_same_rows(
        collect_rows(recommendation.select_top_k(options, "score", 3)), expected
    )


def test_one_rush_day_does_not_inflate_the_forecast(spark, tmp_path):
    ages = [*range(1, 71)] * 10 + [9] * 1_000
    orders = [
        {
            "product_id": "p",
            "quantity": 1,
            "created_at": FORECAST_START - timedelta(days=age),
        }
        for age in ages
    ]
    forecast = collect_rows(
        demand_forecast(spark, add_rows(tmp_path, shop_orders=orders)), "forecast_units"
    )
    assert forecast == [(pytest.approx(10, rel=0.25),)] * 14
