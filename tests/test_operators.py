"""Test operators against plain Python on random, skewed data where one key holds at least a third of the rows."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmart.operators import constraints, lookups, merges, sequences
from reelmart.operators.asof import as_of_join
from reelmart.operators.chains import reachable_links
from reelmart.operators.components import connected_components
from reelmart.operators.cooccurrence import (
    find_connecting_pairs,
    count_cooccurring_pairs,
)
from reelmart.operators.heavy_hitters import heavy_hitters
from reelmart.operators.medians import aggregate_with_median
from reelmart.operators.pagerank import bipartite_pagerank
from tests.building import at
from tests.comparing import collect_sorted

pytestmark = pytest.mark.usefixtures("small_blocks")


@pytest.fixture
def table(foreign_spark):
    def create_df(rows, columns):
        return foreign_spark.createDataFrame(
            pa.table(list(map(list, zip(*rows))), columns.split())
        ).repartition(3)

    return create_df


@pytest.fixture
def dice():
    return random.Random(5)


def sample_skewed_key(rng):
    return rng.choice(["hot"] * 6 + list("abcdexyz"))


def test_positions_are_consecutive_in_sort_order(table, dice):
    rows = [
        (sample_skewed_key(dice), number) for number in dice.sample(range(999), 200)
    ]
    numbered = sequences.with_position(
        table(rows, "key number"), ["key", F.desc("number")]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1]))
    assert collect_sorted(numbered, "position", "key", "number") == [
        (n, *row) for n, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_timeline_windows_span_blocks_but_not_keys(
    table, dice, monkeypatch, block_rows
):
    monkeypatch.setattr(sequences, "BLOCK_ROWS", block_rows)
    keys = [dice.choice([sample_skewed_key(dice)] * 5 + [None]) for _ in range(150)]
    rows = [
        (seq, key, dice.choice([None, *range(-9, 9)])) for seq, key in enumerate(keys)
    ]

    def build_lag_lead_columns(window):
        return {
            "far_back": F.lag("turn", 10).over(window),
            "next": F.lead("turn").over(window),
        }

    timeline = (
        sequences.Timeline.of(table(rows, "turn key value"), ["key"], ["turn"])
        .with_neighbours(build_lag_lead_columns, before=10, after=1)
        .with_max_before("highest", F.col("value"))
        .with_sum_before("total", F.col("value"))
    )
    expected = []
    for seq, key, _ in rows:
        preceding_rows = [row for row in rows[:seq] if row[1] == key]
        values = [row[2] for row in preceding_rows if row[2] is not None]
        lead_seq = next((row[0] for row in rows[seq + 1 :] if row[1] == key), None)
        lag_seq = preceding_rows[-10][0] if len(preceding_rows) >= 10 else None
        expected.append(
            (seq, lag_seq, lead_seq, max(values, default=None), sum(values))
        )
    assert (
        collect_sorted(timeline.rows, "turn", "far_back", "next", "highest", "total")
        == expected
    )


def test_as_of_join_matches_latest_fact_at_or_before_row_time(table, dice):
    facts = {
        (sample_skewed_key(dice), dice.randrange(30)): dice.choice([None, 1, 2, 3])
        for _ in range(60)
    }
    rows = [
        (row_id, dice.choice([sample_skewed_key(dice), "unknown"]), dice.randrange(30))
        for row_id in range(120)
    ]
    facts_df = table(
        [(*key_and_ts, value) for key_and_ts, value in facts.items()] + [(None, 0, 9)],
        "key known_at value",
    )
    events_df = table([*rows, (120, None, 5), (121, "hot", None)], "number key at")
    expected = []
    for row_id, key, ts in rows:
        latest = max(
            (
                known_at
                for fact_key, known_at in facts
                if fact_key == key and known_at <= ts
            ),
            default=None,
        )
        expected.append((row_id, latest, facts.get((key, latest))))
    joined = as_of_join(events_df, facts_df, ["key"], F.col("at"), "known_at")
    assert collect_sorted(joined, "number", "known_at", "value") == [
        *expected,
        (120, None, None),
        (121, None, None),
    ]


@pytest.mark.parametrize("split_keys", [1, 1000])
def test_salted_lookup_matches_left_join(table, dice, monkeypatch, split_keys):
    monkeypatch.setattr(lookups, "SPLIT_KEYS", split_keys)
    rows = [
        (row_id, dice.choice([sample_skewed_key(dice)] * 3 + [None]))
        for row_id in range(200)
    ]
    values = {"hot": 1, "a": 2, "b": None, "unused": 3}
    lookup = table([*values.items(), (None, 4)], "key value")
    joined = lookups.join_salted_lookup(
        table(rows, "number key"), lookup, "key", row_id="number"
    )
    assert collect_sorted(joined, "number", "key", "value") == [
        (row_id, key, values.get(key)) for row_id, key in rows
    ]


@pytest.mark.parametrize("rows_per_key", [2, 5])
def test_wide_lookup_matches_left_join(table, dice, rows_per_key):
    rows = [
        (row_id, dice.choice([sample_skewed_key(dice)] * 3 + [None]))
        for row_id in range(200)
    ]
    values = {"hot": [1, 2], "a": [3, 4], "b": [None], "unused": [5]}
    lookup = table(
        [*((key, value) for key in values for value in values[key]), (None, 6)],
        "key value",
    )
    joined = lookups.join_wide_lookup(
        table(rows, "number key"), lookup, "key", "number", rows_per_key
    )
    expected = [
        (row_id, key, value)
        for row_id, key in rows
        for value in values.get(key, [None])
    ]
    assert collect_sorted(joined, "number", "key", "value") == expected


def test_medians_are_exact(table, dice):
    groups = {
        "spread, even": [dice.gauss(0, 1e6) for _ in range(3000)],
        "spread, odd": [dice.expovariate(1) for _ in range(501)],
        "two values": [1.0] * 40 + [9.0] * 40,
        "all equal": [4.0] * 100,
        "small": [3.0, 1.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("unknown", None)]
    result = aggregate_with_median(
        table(rows, "key value"), ["key"], "value", "median", rows=(F.count("*"), F.sum)
    )
    expected = [
        (key, len(values) + 1, statistics.median(values))
        for key, values in groups.items()
    ]
    assert collect_sorted(result) == sorted([*expected, ("unknown", 1, None)])


def test_raises_when_bracket_misses_median(table, monkeypatch):
    monkeypatch.setattr("reelmart.operators.medians.BRACKET_ERRORS", 0)
    df = table([("even", float(value)) for value in range(200)], "key value")
    with pytest.raises(Exception, match="missed the median"):
        aggregate_with_median(df, ["key"], "value", "median").collect()


def test_upsert_matches_row_by_row_updates_and_is_idempotent(table, dice):
    def make_random_row(key):
        return (
            key,
            dice.choice([None, 1, 2, 3]),
            dice.choice([None, 7, 8]),
            at(days=dice.randrange(4)),
        )

    existing = [make_random_row(key) for key in ["hot", "a", "b", "c", "idle"]]
    incoming = [(*make_random_row(sample_skewed_key(dice)), seq) for seq in range(40)]
    expected = {row[0]: row for row in existing}
    for key, value, opened, changed_at, _ in incoming:
        if key not in expected:
            expected[key] = (key, value, opened, changed_at)
        elif changed_at > expected[key][3]:
            expected[key] = (key, value, expected[key][2], changed_at)

    def upsert(target_df):
        batch = cast_to_ntz(
            table(incoming + incoming[:9], "key value opened changed_at turn")
        )
        return merges.upsert_if_newer(
            target_df, batch, ["key"], "changed_at", ["turn"], write_once=["opened"]
        )

    def cast_to_ntz(df):
        return df.withColumn("changed_at", F.col("changed_at").cast("timestamp_ntz"))

    upserted = upsert(cast_to_ntz(table(existing, "key value opened changed_at")))
    assert (
        collect_sorted(upserted)
        == collect_sorted(upsert(upserted))
        == sorted(expected.values())
    )


def test_incremental_replacing_merge_matches_single_merge(table, dice):
    rows = [(sample_skewed_key(dice), dice.randrange(3), seq) for seq in range(60)]

    def merge(df):
        return merges.replacing_merge(df, ["key"], ["version", "turn"]).drop("versions")

    merged = merge(
        merge(table(rows[30:], "key version turn")).union(
            table(rows[:30], "key version turn")
        )
    )
    assert collect_sorted(merged) == [
        max(group) for _, group in itertools.groupby(sorted(rows), lambda row: row[0])
    ]


def test_summing_merge_preserves_totals_and_optionally_drops_zero_rows(table):
    df = table(
        [("a", "z", 1, None), ("a", "y", 2, None), ("b", "x", 5, 0), ("b", "x", -5, 0)],
        "key label n m",
    )
    merged = merges.summing_merge(df, ["key"], ["n", "m"], smallest=["label"])
    assert collect_sorted(merged) == [("a", "y", 3, None), ("b", "x", 0, 0)]
    assert collect_sorted(
        merges.summing_merge(df, ["key"], ["n", "m"], drop_zero=True)
    ) == [("a", 3, None)]


def test_constraints_report_and_list_violations(table):
    df = table(
        [("UCa", 0), ("UCa", 101), ("UCb\n", None), (None, -1), (None, 100)], "id rate"
    )
    rules = [
        constraints.not_null("id"),
        constraints.matches("id", "UC[a-z]+"),
        constraints.in_range("rate", 0, 100),
    ]
    assert collect_sorted(constraints.build_rule_report(df, rules, ["id"])) == [
        ("id", "format", 5, 1, "UCb\n"),
        ("id", "not_null", 5, 2, None),
        ("rate", "range_0_100", 5, 2, "UCa"),
    ]
    assert collect_sorted(constraints.find_violations(df, rules), "violations") == [
        (["id.format"],),
        (["id.not_null"],),
        (["id.not_null", "rate.range_0_100"],),
        (["rate.range_0_100"],),
    ]
    assert collect_sorted(constraints.find_duplicate_keys(df, ["id"])) == [("UCa", 2)]


@pytest.mark.parametrize("partners_per_row", [1, 4, 64])
def test_cooccurrence_counts_are_exact_for_any_set_size(table, dice, partners_per_row):
    sets = [
        sorted(dice.sample(range(40), dice.choice([1, 2, 3, 4, 5, 12, 30])))
        for _ in range(25)
    ]
    sets += [list(range(100, 110))] * 2 + [list(range(200, 220))]
    counts = Counter(
        pair for items in sets for pair in itertools.combinations(items, 2)
    )
    pairs = count_cooccurring_pairs(
        table(Counter(map(tuple, sets)).items(), "items copies"), partners_per_row
    )
    assert collect_sorted(pairs) == sorted(
        (*pair, count) for pair, count in counts.items() if count > 1
    )


def test_large_set_does_not_cause_pair_explosion(table):
    sets_df = table(
        [(list(range(200_000)), 1), ([5, 77_777, 300_000], 1)], "items copies"
    )
    assert collect_sorted(count_cooccurring_pairs(sets_df)) == [(5, 77_777, 2)]


@pytest.mark.parametrize("extra, copies", [([], [2]), ([20_000], [1, 1])])
def test_connecting_pairs_form_star_graph_for_large_similar_sets(table, extra, copies):
    sets_df = table(
        zip([list(range(20_000)), [*range(20_000), *extra]], copies), "items copies"
    )
    assert collect_sorted(find_connecting_pairs(sets_df)) == [
        (0, item) for item in range(1, 20_000)
    ]


@pytest.mark.parametrize("partners_per_row", [3, 64])
def test_connecting_pairs_yield_same_components_as_cooccurring_pairs(
    table, dice, partners_per_row
):
    sets = [
        sorted(dice.sample(range(150), dice.choice([1, 2, 3, 5, 12, 30])))
        for _ in range(20)
    ]
    sets_df = table(Counter(map(tuple, sets + sets[:3])).items(), "items copies")
    pair_dfs = (
        find_connecting_pairs(sets_df, partners_per_row),
        count_cooccurring_pairs(sets_df),
    )
    assert collect_sorted(connected_components(pair_dfs[0])) == collect_sorted(
        connected_components(pair_dfs[1])
    )


def test_connected_components_of_long_chain_star_and_pair(table, dice):
    chain = [f"c{number}" for number in dice.sample(range(9999), 1500)]
    star = ["hub", *map("s{}".format, range(700))]
    edges = [*zip(chain, chain[1:]), *(("hub", leaf) for leaf in star[1:]), ("p", "q")]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(table(edges, "a b")).collect():
        nodes_by_component[component].add(node)
    assert nodes_by_component == {
        "p": {"p", "q"},
        "hub": set(star),
        min(chain): set(chain),
    }


@pytest.mark.parametrize("iterations", [0, 1, 2, 9])
def test_pagerank_matches_reference_power_iteration(table, dice, iterations):
    weights = {
        (dice.choice("abcdefgh"), sample_skewed_key(dice)): dice.randint(1, 5)
        for _ in range(40)
    }
    graph = defaultdict(dict)
    for (left, right), weight in weights.items():
        graph["left", left]["right", right] = graph["right", right]["left", left] = (
            weight
        )
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(graph)
            + 0.85
            * sum(
                scores[n] * w / sum(graph[n].values()) for n, w in graph[node].items()
            )
            for node in graph
        }
    edges = table(
        [(*pair, weight) for pair, weight in weights.items()], "left right weight"
    )
    ranked = bipartite_pagerank(edges, "left", "right", iterations)
    assert {
        (kind, node): score for kind, node, score in ranked.collect()
    } == pytest.approx(scores)


def test_reachable_links_cover_requested_length_and_handle_cycles(table):
    long_chain = [("long", str(step), str(step + 1)) for step in range(100)]
    cyclic_links = [("loop", "0", "1"), ("loop", "1", "0"), ("loop", "astray", "0")]
    links = table(
        [*long_chain, *cyclic_links, ("headless", "1", "2")], "key node successor"
    )
    reachable = reachable_links(
        links, ["key"], "node", "successor", start="0", length=6
    )
    assert collect_sorted(reachable) == sorted([*long_chain[:8], *cyclic_links[:2]])


def test_heavy_hitters_stay_within_error_bounds_on_long_tail(table, dice):
    values = (
        ["hot"] * 20_000
        + ["warm"] * 3100
        + ["cool"] * 2300
        + [f"tail{i}" for i in range(35_000)]
    )
    dice.shuffle(values)
    hitters = heavy_hitters(
        table([(value,) for value in [*values, None]], "word"),
        "word",
        share=0.05,
        error=0.01,
    )
    counts = Counter(values)
    assert [value for value, _, _ in collect_sorted(hitters)] == ["hot", "warm"]
    for value, estimate, total in hitters.collect():
        assert total == len(values)
        assert counts[value] - 0.01 * total <= estimate <= counts[value]
