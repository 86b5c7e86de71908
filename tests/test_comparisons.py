"""Campaign lift, returning customers, bundles and limits on made-up rows with a known answer."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.bundles import product_sets
from cohortlens.operators.disjoint import combined_results, save_results
from cohortlens.operators.lift import balance, matched_users, mean_lift
from cohortlens.operators.retention import movements, repeat_curve, save_active_users
from cohortlens.operators.shifts import find_shifts
from cohortlens.operators.user_limits import save_user_hours, user_hour_limits


def test_a_planted_effect_is_found_among_users_who_differ_beforehand(spark):
    rng = random.Random(3)
    people = []
    for i in range(6000):
        orders = int(rng.expovariate(0.2))
        took_part = rng.random() < 0.1 + 0.5 * min(orders, 15) / 15  # busy users take part more often
        people.append((f"u{i}", took_part, orders, 20.0 * orders + rng.random(), 10.0 * orders + 50 * took_part + rng.gauss(0, 5)))
    users = spark.createDataFrame(people, "user_id string, took_part boolean, orders long, amount double, later double")
    pairs = matched_users(spark, users, ("orders", "amount")).cache()
    found = pairs.collect()
    assert len({p.matched_user_id for p in found}) == len({p.user_id for p in found}) == len(found) > 0.5 * sum(p[1] for p in people)
    took_part = {p[0] for p in people if p[1]}
    assert all(p.user_id in took_part and p.matched_user_id not in took_part for p in found)
    assert all(abs(r.difference) < 0.05 for r in balance(users, pairs, ("orders", "amount")).collect())
    later = {p[0]: p[4] for p in people}
    lifts = spark.createDataFrame([(later[p.user_id] - later[p.matched_user_id],) for p in found], "lift double")
    result = mean_lift(lifts).first()
    assert abs(result.mean_lift - 50) <= 2 and 0 < result.margin < 2
    others = [p[4] for p in people if not p[1]]
    assert np.mean([p[4] for p in people if p[1]]) - np.mean(others) > 70  # what a plain comparison would say


def test_nobody_to_compare_with(spark):
    users = spark.createDataFrame([("a", True, 1), ("b", True, 1)], "user_id string, took_part boolean, orders long")
    assert matched_users(spark, users, ["orders"]).count() == matched_users(spark, users.limit(0), ["orders"]).count() == 0


def test_young_cohorts_count_only_for_months_they_have_reached(spark):
    start = {"a": datetime(2018, 12, 5), "b": datetime(2018, 12, 6), "c": datetime(2019, 1, 7), "d": datetime(2019, 2, 8)}
    anchors = spark.createDataFrame([(u, at, at.date().replace(day=1)) for u, at in start.items()],
                                    "user_id string, first_order_ts timestamp_ntz, cohort_month date")
    # a returns after a month; b only repeats the first moment; c returns in the same month, d not yet.
    orders = [("a", start["a"]), ("a", datetime(2019, 1, 1)), ("b", start["b"]), ("b", datetime(2018, 12, 1)), ("c", datetime(2019, 1, 8)),
              ("d", start["d"]), (None, start["d"])]
    activity = spark.createDataFrame(orders, "user_id string, order_creation_date timestamp_ntz")
    found = {(r.cohort_year, r.MonFromFirst): (r.at_risk, r.returned, round(r.returned_share, 6))
             for r in repeat_curve(anchors, activity, date(2019, 2, 1)).collect()}
    assert found == {(None, 0): (4, 1, 0.25), (None, 1): (2, 1, 0.625), (None, 2): (1, 0, 0.625),
                     (2018, 0): (2, 0, 0.0), (2018, 1): (2, 1, 0.5), (2018, 2): (1, 0, 0.5), (2019, 0): (2, 1, 0.5)}


def test_customers_kept_lost_and_won(spark, scratch):
    active = {date(2018, 11, 1): range(0, 3000), date(2018, 12, 1): range(1000, 3500), date(2019, 2, 1): range(2900, 9000)}
    for month, users in active.items():
        save_active_users(spark.createDataFrame([(f"u{u}", month) for u in users], "user_id string, month date"), scratch)
    found = {(r.from_month, r.to_month): (r.kept_est, r.lost_est, r.won_est) for r in movements(spark, scratch).collect()}
    sets = {m: set(u) for m, u in active.items()}
    assert found == {(a, b): (len(sets[a] & sets[b]), len(sets[a] - sets[b]), len(sets[b] - sets[a])) for a, b in combinations(active, 2)}


def test_product_sets_match_a_count_of_every_set(spark):
    rng = random.Random(4)
    baskets = [set(rng.sample("abcdef", rng.choice([1, 1, 2, 3, 5]))) for _ in range(300)]
    usage = [(f"u{i}", p) for i, basket in enumerate(baskets) for p in basket] + [(None, "a"), ("x", None)]
    found = {tuple(r.products): (r.users, round(r.share, 9), round(r.lift, 9))
             for r in product_sets(spark, spark.createDataFrame(usage, "user_id string, sub_domain string"), 0.05).collect()}
    share = lambda s: sum(s <= b for b in baskets) / len(baskets)
    sets = [set(s) for n in range(2, 7) for s in combinations("abcdef", n)]
    assert found == {tuple(sorted(s)): (round(share(s) * 300), round(share(s), 9), round(share(s) / math.prod(share({p}) for p in s), 9))
                     for s in sets if round(share(s) * 300) >= 15}


def test_sets_that_share_a_user_do_not_add_up(spark, scratch):
    sizes = "user_set string, cohort_month date, UserCount long"
    activity = "user_set string, cohort_month date, MonFromFirst int, UserCount long, TxnCount long, Amount decimal(10,2), Discount decimal(10,2)"

    def save(name, *users):
        month = date(2019, 1, 1)
        save_results(scratch, spark.createDataFrame([(name, u) for u in users], "user_set string, user_id string"),
                     spark.createDataFrame([(name, month, len(users))], sizes), spark.createDataFrame([(name, month, 0, 1, 2, None, None)], activity))

    save("a", "u1", "u2")
    save("b", "u3")
    found = [[tuple(r)[1:] for r in frame.collect()] for frame in combined_results(spark, scratch)]
    assert found == [[(3,)], [(0, 2, 4, None, None)]]
    save("c", "u3")
    with pytest.raises(ValueError, match="u3"):
        combined_results(spark, scratch)


def test_limits_from_daily_summaries_are_close_to_exact_ones(spark, scratch):
    rng, start = random.Random(6), datetime(2019, 1, 1, 9)
    txns = [(i, start + timedelta(days=i % 20), "GMV", round(rng.lognormvariate(3, 1), 2), f"u{i % 9000}" if i % 50 else None) for i in range(60_000)]
    feed = spark.createDataFrame(txns, "txn_id long, ts timestamp_ntz, Metric string, value double, user_id string").withColumn(
        "value", F.col("value").cast("decimal(18,2)"))
    cut = F.lit("2019-01-20").cast("timestamp_ntz")
    save_user_hours(feed.where(F.col("ts") < cut), scratch)
    save_user_hours(feed.where(F.col("ts") >= cut), scratch)
    points = {}
    for _, ts, _, value, user in txns:
        if user:
            points[user, ts] = points.get((user, ts), 0) + value
    found = user_hour_limits(spark, scratch, [date(2019, 1, 5), date(2019, 2, 1)], [0.8, 0.99]).collect()
    assert len(found) == 6
    for r in found:
        half = range(1, 16) if r.HalfOfMonth == "FirstHalf" else range(16, 32)
        own = np.sort([round(v, 2) for (_, ts), v in points.items() if ts.date() < r.as_of and ts.day in half])
        assert r.points == len(own) and abs(np.searchsorted(own, r.limit_est - 0.001) + 1 - math.ceil(r.level * len(own))) <= 0.01 * len(own)


def test_shifts_but_not_rhythm_or_heavy_days(spark):
    rng = np.random.default_rng(7)
    half = np.tile(np.repeat([0, 1], 15), 6)
    days = 5 + rng.normal(0, 0.1, 180) - 0.5 * half
    days[[20, 77, 78, 140]] += 3
    assert list(find_shifts(days, half)) == []
    days[70:] += np.log(2)
    days[130:] -= np.log(3)
    (first, up), (second, down) = find_shifts(days, half)
    assert abs(first - 70) <= 1 and abs(second - 130) <= 1 and abs(up - np.log(2)) < 0.1 and abs(down + np.log(3)) < 0.1
