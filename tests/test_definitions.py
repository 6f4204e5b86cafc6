"""Compare jobs with plain Python reference implementations, independently of their reference SQL.

The edge-case tables contain many ties, and small top-N limits exercise every tie-breaker.
"""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations, product
from statistics import correlation, fmean

import pytest

from pairwell import Support
from pairwell.plans import (
    basket_patterns,
    catalogue,
    evaluating,
    learning,
    recommending,
)
from pairwell.plans import transaction_patterns as dense
from tests import brute_force, made_up
from tests.comparing import assert_rows


def round_to_half_star(mean):
    return math.ceil(math.floor(10 * mean + Fraction(1, 2)) / 5) / 2


def error_metrics(errors):
    """Return the count, mean absolute error (MAE) and root mean squared error (RMSE)."""
    errors = [float(error) for error in errors]
    if not errors:
        return 0, None, None
    return len(errors), fmean(map(abs, errors)), brute_force.rmse(errors)


class ReferenceRecommender:
    def __init__(self, prefs):
        self.prefs = prefs
        self.rated = defaultdict(set, brute_force.grouped(prefs))
        self.raters = brute_force.grouped((item, user) for user, item in prefs)
        self.users = sorted(self.rated)
        self.n = Counter(
            pair for items in self.rated.values() for pair in product(items, repeat=2)
        )

    def mean(self, user, item, weight_fn=None):
        """Return the exact weighted mean (None if the total weight is 0) and the total weight."""
        weights = {
            source: (weight_fn or self.n.__getitem__)((source, item))
            for source in self.rated[user]
        }
        weight = sum(weights.values())
        total = sum(
            n * Fraction(self.prefs[user, source]) for source, n in weights.items()
        )
        return total / weight if weight else None, weight

    def scores(self, user, weight_fn=None):
        """Return ``(item, score, weight)`` for the user's unrated items, highest score first."""
        unrated = self.raters.keys() - self.rated[user]
        means = {item: self.mean(user, item, weight_fn) for item in unrated}
        rows = [
            (item, round_to_half_star(mean), weight)
            for item, (mean, weight) in means.items()
            if weight
        ]
        return sorted(rows, key=lambda row: (-row[1], -row[2], row[0]))

    def listed(self, user):
        return [item for item, _, _ in self.scores(user)[:10]]


@pytest.fixture(scope="module")
def model(odd_tables):
    return ReferenceRecommender(brute_force.prefs(odd_tables))


@pytest.fixture(scope="module")
def cases(odd_tables, model):
    test_prefs = brute_force.prefs(odd_tables, "test_ratings")
    return {pair: pref for pair, pref in test_prefs.items() if pair not in model.prefs}


@pytest.fixture
def check(spark, odd_tables):
    def assert_job_output(job, expected, **parameters):
        assert expected
        assert_rows(job(spark, odd_tables, **parameters), expected)

    return assert_job_output


def test_holdout_predictions_cover_every_status(check, odd_tables, model):
    def expected_prediction(user, item):
        mean, weight = model.mean(user, item)
        skip_reasons = {
            "unknown_user": user not in model.users,
            "unknown_item": item not in model.raters,
            "already_rated": (user, item) in model.prefs,
            "no_overlap": not weight,
        }
        status = next((name for name, applies in skip_reasons.items() if applies), None)
        return (
            (status, None, None)
            if status
            else ("scored", weight, round_to_half_star(mean))
        )

    expected = [
        (*pair, *expected_prediction(*pair))
        for pair in brute_force.read_requests(odd_tables)
    ]
    assert len({row[2] for row in expected}) == 5
    check(evaluating.holdout_predictions, expected)


def test_holdout_accuracy(check, model, cases):
    def mean_rating(pairs):
        return fmean(model.prefs[pair] for pair in pairs) if pairs else None

    errors = defaultdict(list)
    for (user, item), pref in cases.items():
        mean, weight = model.mean(user, item)
        for method, prediction in {
            "score": round_to_half_star(mean) if weight else None,
            "mean": mean,
            "user_average": mean_rating([(user, other) for other in model.rated[user]]),
            "item_average": mean_rating(
                [(other, item) for other in model.raters.get(item, ())]
            ),
            "overall_average": mean_rating(model.prefs),
        }.items():
            errors[method] += [] if prediction is None else [prediction - pref]
    rows = [
        (
            method,
            len(cases),
            len(method_errors),
            fmean(method_errors),
            *error_metrics(method_errors)[1:],
        )
        for method, method_errors in errors.items()
    ]
    check(evaluating.holdout_accuracy, rows)


def test_holdout_ranking_quality(check, model, cases):
    relevant = brute_force.grouped(pair for pair, pref in cases.items() if pref >= 4)

    def ranking_metrics(user, cutoff):
        hits = [
            idx
            for idx, item in enumerate(model.listed(user)[:cutoff])
            if item in relevant[user]
        ]
        ideal_hits = range(min(cutoff, len(relevant[user])))
        dcg, ideal_dcg = (
            sum(1 / math.log2(idx + 2) for idx in indices)
            for indices in (hits, ideal_hits)
        )
        return len(hits) / cutoff, len(hits) / len(relevant[user]), dcg / ideal_dcg

    expected = [
        (
            cutoff,
            len(relevant),
            *map(fmean, zip(*(ranking_metrics(user, cutoff) for user in relevant))),
        )
        for cutoff in (1, 5, 10)
    ]
    check(evaluating.holdout_ranking_quality, expected)


def test_leave_one_out_error(check, model):
    def leave_one_out_weight(pair):
        return 0 if pair[0] == pair[1] else model.n[pair] - 1

    def iter_errors(item):
        for user in model.raters[item]:
            mean, weight = model.mean(user, item, leave_one_out_weight)
            if weight:
                yield round_to_half_star(mean) - model.prefs[user, item]

    rows = [
        (item, len(users), *error_metrics(iter_errors(item)))
        for item, users in model.raters.items()
    ]
    check(evaluating.leave_one_out_error, rows)


def test_quarterly_backtest(check, odd_tables):
    dated_ratings = [
        row for row in brute_force.read_valid_ratings(odd_tables) if row["rated_at"]
    ]
    dated_ratings.sort(key=lambda row: (row["rated_at"], -row["pref"]), reverse=True)
    prefs_by_quarter = defaultdict(dict)
    train_prefs = {}
    expected = []
    for pair, row in {
        (row["user_id"], row["item_id"]): row for row in dated_ratings
    }.items():
        prefs_by_quarter[truncate_to_quarter(row["rated_at"])][pair] = row["pref"]
    for quarter, prefs in sorted(prefs_by_quarter.items()):
        recommender = ReferenceRecommender(train_prefs)
        means = {pair: recommender.mean(*pair)[0] for pair in prefs}
        errors = [
            round_to_half_star(mean) - prefs[pair]
            for pair, mean in means.items()
            if mean is not None
        ]
        expected.append((quarter, len(prefs), *error_metrics(errors)))
        train_prefs = train_prefs | prefs
    check(evaluating.quarterly_backtest, expected)


def truncate_to_quarter(timestamp):
    return date(timestamp.year, timestamp.month - (timestamp.month - 1) % 3, 1)


def test_slope_one_predictions(check, odd_tables, model):
    expected = []
    for user, item in brute_force.read_requests(odd_tables) - model.prefs.keys():
        estimates = [
            model.prefs[user, source]
            + model.prefs[other, item]
            - model.prefs[other, source]
            for source in model.rated[user]
            for other in model.raters[source] & model.raters.get(item, set())
        ]
        expected += (
            [(user, item, len(estimates), fmean(estimates))] if estimates else []
        )
    check(evaluating.slope_one_predictions, expected)


def test_recommendation_reasons(check, model):
    def expected_reason(user, item):
        counts = {
            source: model.n[source, item]
            for source in model.rated[user]
            if model.n[source, item]
        }
        source = min(
            counts,
            key=lambda source: (-counts[source] * model.prefs[user, source], source),
        )
        return (
            source,
            model.prefs[user, source],
            counts[source] / sum(counts.values()),
            len(counts),
        )

    recommended = [(user, item) for user in model.users for item in model.listed(user)]
    check(
        recommending.recommendation_reasons,
        [(*pair, *expected_reason(*pair)) for pair in recommended],
    )


def test_recommend_with_fallback(check, odd_tables, model):
    items_by_popularity = sorted(
        model.raters, key=lambda item: (-len(model.raters[item]), item)
    )
    requests = brute_force.read_table_rows(odd_tables, "test_ratings")
    expected = []
    for user in {row["user_id"] for row in requests} - {None}:
        excluded = model.rated[user] | set(model.listed(user))
        entries = [(item, score, "personal") for item, score, _ in model.scores(user)]
        entries += [
            (item, None, "popular")
            for item in items_by_popularity
            if item not in excluded
        ]
        expected += [(user, rank, *entry) for rank, entry in enumerate(entries[:10], 1)]
    check(recommending.recommend_with_fallback, expected)


def test_recommend_by_neighbours(check, model):
    neighbour_weights = Counter()
    for item in model.raters:
        others = sorted(
            model.raters.keys() - {item},
            key=lambda other: (-model.n[item, other], other),
        )
        neighbour_weights.update(
            {(item, other): model.n[item, other] for other in others[:3]}
        )
    expected = [
        (user, item, weight, score)
        for user in model.users
        for item, score, weight in model.scores(user, neighbour_weights.__getitem__)
    ]
    check(recommending.recommend_by_neighbours, expected, neighbours=3)


def test_item_audiences(check, model):
    candidates = brute_force.grouped(
        (item, (-score, -weight, user))
        for user in model.users
        for item, score, weight in model.scores(user)
    )
    expected = [
        (item, rank, user, -score, -weight, len(users))
        for item, users in candidates.items()
        for rank, (score, weight, user) in enumerate(sorted(users)[:4], 1)
    ]
    check(recommending.item_audiences, expected, size=4)


def test_item_exposure(check, model):
    recommendation_lists = [model.listed(user) for user in model.users]
    expected = []
    for item, users in model.raters.items():
        ranks = [
            items.index(item) + 1 for items in recommendation_lists if item in items
        ]
        mean_rank = fmean(ranks) if ranks else None
        expected.append((item, len(users), len(ranks), ranks.count(1), mean_rank))
    check(recommending.item_exposure, expected)


def test_similar_items(check, model):
    expected = []
    for item, users in model.raters.items():
        neighbours = [
            (
                other,
                len(users & other_users),
                len(users & other_users) / len(users | other_users),
            )
            for other, other_users in model.raters.items()
            if other != item and users & other_users
        ]
        neighbours.sort(key=lambda row: (-row[2], row[0]))
        expected += [(item, rank, *row) for rank, row in enumerate(neighbours[:3], 1)]
    check(catalogue.similar_items, expected, size=3)


def test_significant_item_pairs(check, model):
    users, expected = set(model.users), []
    for item_a, item_b in combinations(sorted(model.raters), 2):
        a, b = model.raters[item_a], model.raters[item_b]
        llr = 2 * sum(
            len(x & y) * math.log(len(x & y) * len(users) / (len(x) * len(y)))
            for x, y in product((a, users - a), (b, users - b))
            if x & y
        )
        if llr >= 10.83 and len(a & b) * len(users) > len(a) * len(b):
            expected.append((item_a, item_b, len(a & b), llr))
    check(catalogue.significant_item_pairs, expected)


def test_item_rating_correlation(check, model):
    expected = []
    for pair in combinations(sorted(model.raters), 2):
        co_raters = sorted(model.raters[pair[0]] & model.raters[pair[1]])
        x, y = ([model.prefs[user, item] for user in co_raters] for item in pair)
        if len(co_raters) >= 5:
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            expected.append(
                (*pair, len(co_raters), correlation(x, y) if has_variance else None)
            )
    check(catalogue.item_rating_correlation, expected)


def test_rating_biases(check, model):
    def fit_bias(pairs, other_bias):
        return sum(model.prefs[pair] - mean - other_bias(pair) for pair in pairs) / (
            len(pairs) + 5
        )

    mean, user_biases = fmean(model.prefs.values()), dict.fromkeys(model.users, 0.0)
    by_user = brute_force.grouped((pair[0], pair) for pair in model.prefs)
    by_item = brute_force.grouped((pair[1], pair) for pair in model.prefs)
    for _ in range(10):
        item_biases = {
            item: fit_bias(pairs, lambda pair: user_biases[pair[0]])
            for item, pairs in by_item.items()
        }
        user_biases = {
            user: fit_bias(pairs, lambda pair: item_biases[pair[1]])
            for user, pairs in by_user.items()
        }
    expected = [
        ("user", user, len(by_user[user]), bias) for user, bias in user_biases.items()
    ]
    expected += [
        ("item", item, len(by_item[item]), bias) for item, bias in item_biases.items()
    ]
    check(learning.rating_biases, expected)


def test_session_next_items_match_hand_computed_example(spark, tmp_path):
    # Item 3 follows a gap of exactly 30 minutes; item 9 follows a longer gap.
    events_by_user = {
        7: [(0, 1), (0, 2), (30, 3), (40, 1), (41, 3), (72, 9), (73, 1), (74, 2)],
        8: [(75, 1)],
    }
    rows = [
        (user, item, 1.0, datetime(2024, 1, 1) + timedelta(minutes=minute))
        for user, events in events_by_user.items()
        for minute, item in events * 2
    ]
    expected = [(1, 1, 2, 1, 1 / 3), (1, 2, 3, 1, 1 / 3), (2, 1, 3, 1, 0.5)]
    expected += [(3, 1, 1, 1, 1.0), (9, 1, 1, 1, 1.0)]
    tables = made_up.write_tables(tmp_path, ratings=rows)
    assert_rows(catalogue.session_next_items(spark, tables), expected)


@pytest.fixture(scope="module")
def lines(odd_tables):
    return brute_force.read_transactions(odd_tables)


@pytest.fixture(scope="module")
def frequent(lines):
    return brute_force.count_frequent_itemsets(lines, Fraction(85, 100) * len(lines))


def test_itemset_candidates(check, lines, frequent):
    items = {item for itemset in frequent for item in itemset}
    expected = []
    for itemset in {
        tuple(sorted({*parent, item})) for parent in frequent for item in items
    }:
        k, freq = len(itemset), sum(line.issuperset(itemset) for line in lines)
        n_frequent_subsets = sum(
            subset in frequent for subset in combinations(itemset, k - 1)
        )
        status = "frequent" if itemset in frequent else "infrequent"
        if n_frequent_subsets >= 2 and k <= 8:
            outcome = (status, freq) if n_frequent_subsets == k else ("pruned", None)
            expected.append((list(itemset), k, *outcome))
    assert len({row[2] for row in expected}) == 3
    check(dense.itemset_candidates, expected)


def test_closed_and_maximal_itemsets(check, frequent):
    expected = []
    for itemset, freq in frequent.items():
        superset_counts = [
            count for other, count in frequent.items() if set(itemset) < set(other)
        ]
        if freq not in superset_counts:
            expected.append((list(itemset), len(itemset), freq, not superset_counts))
    check(dense.closed_maximal_itemsets, expected)


def test_support_sweep(check, lines):
    expected = []
    for percent in (85, 90, 100):
        counts = brute_force.count_frequent_itemsets(
            lines, Fraction(percent, 100) * len(lines)
        )
        for k in range(1, 9):
            k_itemsets = [itemset for itemset in counts if len(itemset) == k]
            n_covered = sum(any(map(line.issuperset, k_itemsets)) for line in lines)
            expected.append((percent, k, len(k_itemsets), n_covered))
    check(dense.support_sweep, expected, percents=(85, 90, 100))


def test_unusual_transactions(check, lines, frequent):
    freqs_per_line = [
        [freq for itemset, freq in frequent.items() if line.issuperset(itemset)]
        for line in lines
    ]
    rows = [
        (tid, len(freqs), sum(freqs) / sum(frequent.values()))
        for tid, freqs in enumerate(freqs_per_line, 1)
    ]
    check(dense.unusual_transactions, rows)


@pytest.fixture(scope="module")
def sales(odd_tables):
    rows = brute_force.read_table_rows(odd_tables, "baskets")
    return [
        row | {"items": items}
        for row, items in zip(rows, brute_force.read_baskets(odd_tables))
    ]


def expected_rules(sales):
    """Return ``(antecedent, consequent, freq, support, confidence, lift)`` at default thresholds."""
    counts = brute_force.count_frequent_itemsets([sale["items"] for sale in sales], 10)
    n = len(sales)
    rules = []
    for itemset, freq in counts.items():
        for item in itemset:
            antecedent = tuple(other for other in itemset if other != item)
            if antecedent and 5 * freq >= 3 * counts[antecedent]:
                confidence = freq / counts[antecedent]
                lift = confidence * n / counts[item,]
                rules.append((list(antecedent), item, freq, freq / n, confidence, lift))
    return rules


def expected_suggestions(rules, basket):
    """Return ``(item, confidence)`` suggestions for the basket, highest confidence first."""
    max_confidence = {}
    for antecedent, item, _, _, confidence, _ in rules:
        if basket.issuperset(antecedent) and item not in basket:
            max_confidence[item] = max(confidence, max_confidence.get(item, 0))
    return sorted(
        max_confidence.items(), key=lambda suggestion: (-suggestion[1], suggestion[0])
    )


def test_association_rules(check, sales):
    check(basket_patterns.association_rules, expected_rules(sales))


def test_basket_completion(check, sales):
    items_by_tid = brute_force.grouped(
        (sale["tid"], item) for sale in sales for item in sale["items"]
    )
    rules = expected_rules(sales)
    expected = [
        (tid, rank, *suggestion)
        for tid in items_by_tid.keys() - {None}
        for rank, suggestion in enumerate(
            expected_suggestions(rules, items_by_tid[tid])[:2], 1
        )
    ]
    check(basket_patterns.basket_completion, expected, size=2)


def test_basket_completion_quality(check, sales):
    dated_sales = [sale for sale in sales if sale["sold_at"]]
    train_sales = [sale for sale in dated_sales if sale["sold_at"].month < 10]
    test_baskets = [
        sale["items"] for sale in dated_sales if sale["sold_at"].month >= 10
    ]
    cases = [
        (items - {item}, item)
        for items in test_baskets
        if len(items) > 1
        for item in items
    ]
    rules = expected_rules(train_sales)
    counts = Counter(item for sale in train_sales for item in sale["items"])
    methods = {
        "rules": lambda basket: [
            item for item, _ in expected_suggestions(rules, basket)
        ],
        "popular": lambda basket: sorted(
            counts.keys() - basket, key=lambda item: (-counts[item], item)
        ),
    }
    expected = []
    for method, suggest in methods.items():
        served = sum(bool(suggest(basket)) for basket, _ in cases)
        hits = sum(
            held_out_item in suggest(basket)[:2] for basket, held_out_item in cases
        )
        expected.append((method, len(cases), served, hits))
    check(basket_patterns.basket_completion_quality, expected, size=2)


def test_itemset_drift(check, sales):
    by_quarter = defaultdict(list)
    for sale in sales:
        if sale["sold_at"]:
            by_quarter[truncate_to_quarter(sale["sold_at"])].append(sale["items"])
    expected = []
    for itemset in set().union(
        *(
            brute_force.count_frequent_itemsets(baskets, 12)
            for baskets in by_quarter.values()
        )
    ):
        previous_support = None
        for quarter, baskets in sorted(by_quarter.items()):
            freq = sum(items.issuperset(itemset) for items in baskets)
            expected.append(
                (
                    list(itemset),
                    quarter,
                    freq,
                    freq / len(baskets),
                    previous_support,
                    freq >= 12,
                )
            )
            previous_support = freq / len(baskets)
    check(basket_patterns.itemset_drift, expected, support=Support(at_least=12))
