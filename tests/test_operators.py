"""Test DataFrame operators against brute-force results on the large-table and skew code paths."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, groupby, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, when

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import make_domain_df
from trialframe.errors import KeyViolationError, MissingInputError
from trialframe.operators import (
    columns,
    counts,
    intervals,
    joins,
    keys,
    ordering,
    reshape,
)
from trialframe.operators.components import connected_components
from trialframe.operators.cooccurrence import frequent_pairs
from trialframe.operators.profiling import profile_columns
from trialframe.operators.skew import find_hot_keys, salted_join
from trialframe.operators.statistics import describe
from trialframe.plans.events.analysis import add_dose_at_onset
from trialframe.plans.exposure.dosing import get_dosing_intervals, summarise_exposure

pytestmark = pytest.mark.usefixtures("at_scale")


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    configure({"spark.trialframe.hotKeyRows": 100, "spark.sql.shuffle.partitions": 16})
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 500)
    return spark.range(6_000).select(col("id").alias("rec_no"), key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    facts = [
        (n, key)
        for n, key in enumerate(["hot"] * 9 + [None] * 9 + ["lost"] * 9 + ["a", "b"])
    ]
    facts = spark.createDataFrame(facts, "rec_no long, key string")
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, v int"
    )
    assert len(find_hot_keys(facts, ["key"]).weights) == 3
    assert_rows_equal(
        salted_join(facts, lookup, ["key"], how),
        collect_rows(facts.join(lookup, "key", how)),
    )


def test_salted_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(ValueError, match="bigint.*int"):
        salted_join(skewed, spark.createDataFrame([(0,)], "key int"), ["key"])


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    lookup = skewed.groupBy("key").agg(F.max("rec_no").alias("last"))
    assert (
        largest_partition_fraction(skewed.join(lookup, "key").where("last >= rec_no"))
        > 0.5
    )
    assert (
        largest_partition_fraction(
            salted_join(skewed, lookup, ["key"]).where("last >= rec_no")
        )
        < 0.15
    )


def test_hot_keys_share_one_salt_budget(spark):
    facts = spark.range(3_000).select((col("id") % 300).alias("key"))
    n_salts = find_hot_keys(facts, ["key"]).n_salts(budget=500)
    assert 500 <= facts.distinct().agg(F.sum(n_salts)).first()[0] <= 500 + 300


def test_left_join_handles_right_side_skew(spark, skewed):
    left = spark.createDataFrame([(0,), (1,), (2,), (None,)], "key long")
    joined_df = joins.left_join(left, skewed, ["key"])
    assert_rows_equal(joined_df, collect_rows(left.join(skewed, "key", "left")))
    assert largest_partition_fraction(joined_df.where("rec_no >= 0")) < 0.2


def test_apply_window_spreads_hot_group_across_partitions(skewed):
    windowed_df = ordering.apply_window(
        skewed, ["key"], ["rec_no"], {"no": ordering.row_number()}
    )
    assert largest_partition_fraction(windowed_df.where("no > 0")) < 0.2


@given(
    st.lists(
        st.tuples(st.sampled_from([None, "a", "a", "b", "c"]), st.integers(0, 5)),
        min_size=12,
    )
)
def test_apply_window_matches_brute_force(spark, rows):
    input_rows = [
        (group, n, weight, weight or None) for n, (group, weight) in enumerate(rows)
    ]
    window_functions = {
        "no": ordering.row_number(),
        "total": ordering.running_sum("weight"),
        "before": ordering.lag("value"),
        "after": ordering.lead("value"),
        "least": ordering.group_aggregate(F.min, "value"),
    }
    expected = []
    for group in {row[0] for row in input_rows}:
        group_rows = [row for row in reversed(input_rows) if row[0] == group]
        values = [row[3] for row in group_rows]
        totals = accumulate(row[2] for row in group_rows)
        min_value = min(filter(None, values), default=None)
        window_values = zip(totals, [None, *values], [*values[1:], None])
        expected += [
            (*row, row_no, *derived, min_value)
            for row_no, (row, derived) in enumerate(zip(group_rows, window_values), 1)
        ]
    df = spark.createDataFrame(input_rows, "g string, n int, weight int, value int")
    assert_rows_equal(
        ordering.apply_window(df, ["g"], [desc("n")], window_functions), expected
    )


def test_add_row_numbers_returns_globally_sorted_rows(skewed):
    numbered_df = ordering.add_row_numbers(skewed, [desc("key"), "rec_no"], "no")
    sorted_rows = sorted(collect_rows(skewed), key=lambda row: (-row[1], row[0]))
    assert collect_rows(numbered_df) == [
        (row_no, *row) for row_no, row in enumerate(sorted_rows, 1)
    ]
    assert largest_partition_fraction(numbered_df) < 0.15


def test_deduplication_keeps_entire_first_or_last_row(spark):
    df = spark.createDataFrame(
        [(3, "a", "late"), (1, "a", None), (5, None, "x"), (4, None, "y")],
        "rec_no long, key string, value string",
    )
    assert_rows_equal(
        keys.keep_first_per_key(df, ["key"]), [(1, "a", None), (4, None, "y")]
    )
    assert_rows_equal(
        keys.keep_last_per_key(df, ["key"], n=count("*")),
        [(3, "a", "late", 2), (5, None, "x", 2)],
    )


def test_assert_unique_treats_repeated_nulls_as_duplicates(spark):
    keys.assert_unique(
        spark.createDataFrame([("a",), ("A",), (None,)], "k string"), ["k"]
    )
    with pytest.raises(KeyViolationError):
        keys.assert_unique(
            spark.createDataFrame([("a",), (None,), (None,)], "k string"), ["k"]
        )


def test_rename_columns_is_simultaneous_and_fills_nulls_only_in_targets(spark):
    df = spark.createDataFrame(
        [(None, "", None, None)], "a string, b string, c string, d string"
    )
    renamed_df = columns.rename_columns(
        df, {"a": "b", "b": "a", "gone": "c", "x": "y"}, "?"
    )
    assert renamed_df.first().asDict() == {"b": "?", "a": "", "c": "?", "d": None}
    with pytest.raises(ValueError, match="repeat"):
        columns.rename_columns(df, {"a": "b"})
    with pytest.raises(MissingInputError, match="x, y"):
        columns.require_columns(df, ["a", "x", "y"])


def test_left_join_suffixes_duplicate_columns_and_supports_null_safe_keys(spark):
    left = spark.createDataFrame([(1, "a"), (2, None)], "v int, k string")
    right = spark.createDataFrame([("a", 10), (None, 20)], "k string, v int")
    assert joins.left_join(left, right, ["k"]).columns == ["v_x", "k", "v_y"]
    assert_rows_equal(
        joins.left_join(left, right, ["k"]), [(1, "a", 10), (2, None, None)]
    )
    assert_rows_equal(
        joins.left_join(left, right, ["k"], null_safe=True),
        [(1, "a", 10), (2, None, 20)],
    )
    assert_rows_equal(joins.semi_join(left, right.union(right), ["k"]), [(1, "a")])


@pytest.mark.parametrize("n_others", [1, reshape.MAX_NARROW_PIVOT_COLUMNS])
def test_pivot_takes_first_non_null_value(spark, n_others):
    rows = [
        (1, "a", "X", None),
        (3, "a", "X", "late"),
        (2, "a", "X", ""),
        (4, None, "X", "lost"),
    ]
    df = spark.createDataFrame(rows, "rec_no long, k string, name string, value string")
    pivot_columns = {"X": "x"} | {f"Y{n}": f"y{n}" for n in range(n_others)}
    pivoted_df = reshape.pivot_first(df, ["k"], "name", "value", pivot_columns)
    assert_rows_equal(pivoted_df, [("a", "", *[None] * n_others)])


def test_top_values_respects_limit_with_ties(spark):
    df = spark.createDataFrame([(v,) for v in [*"fedcba", None, None]], "v string")
    assert_rows_equal(
        counts.get_top_values(df, "v", 5),
        [(v, 1, rank) for rank, v in enumerate("abcde", 1)],
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            [0.0, 5.0, 10.0, math.inf, math.nan, None],
            [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)],
        ),
        ([3.0, 3.0], [(1, 2.5, 3.0, 0), (2, 3.0, 3.5, 2)]),
        ([None], []),
    ],
)
def test_histogram(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert_rows_equal(counts.compute_histogram(df, "v", 2), expected)


@given(st.lists(st.integers(-50, 50).map(lambda n: n / 8), min_size=2))
def test_describe_matches_numpy(spark, values):
    rows = [("a", v) for v in [*values, None, math.nan]] + [("b", None), ("c", 0.1)]
    stats = [
        np.mean(values),
        np.std(values, ddof=1),
        *np.percentile(values, [0, 25, 50, 75, 100]),
    ]
    assert_rows_equal(
        describe(spark.createDataFrame(rows, "g string, v double"), "v", ["g"]),
        [
            ("a", len(values), *map(float, stats)),
            ("b", 0, *[None] * 7),
            ("c", 1, 0.1, None, *[0.1] * 5),
        ],
    )


def test_profile_columns_handles_dotted_names_and_mixed_types(spark):
    rows = [(" ", 0.0, date.min), (None, -0.0, None), ("", math.nan, date.min)]
    df = spark.createDataFrame(rows, "`a.b` string, x double, d date")
    assert_rows_equal(
        profile_columns({"t": df}),
        [
            ("t", "a.b", 1, "text", 3, 1, 2, 2, 1, True),
            ("t", "x", 2, "number", 3, 1, 0, 1, None, False),
            ("t", "d", 3, "date", 3, 1, 0, 1, None, False),
        ],
    )


@given(
    st.lists(
        st.tuples(st.integers(-200, 200), st.integers(0, 130) | st.just(900)),
        min_size=4,
    )
)
def test_interval_operators_match_day_by_day_brute_force(spark, spans):
    def to_date(epoch_day):
        return date(1970, 1, 1) + timedelta(epoch_day)

    rows = [
        ("s", n, to_date(start), to_date(start + length))
        for n, (start, length) in enumerate(spans)
    ]
    df = spark.createDataFrame(rows, "k string, n int, start_date date, end_date date")
    interval_by_day = {
        start + i: n
        for n, (start, length) in enumerate(spans)
        for i in range(length + 1)
    }

    indexed_days = enumerate(sorted(interval_by_day))
    runs = [
        [d for _, d in run]
        for _, run in groupby(indexed_days, lambda pair: pair[1] - pair[0])
    ]
    assert_rows_equal(
        intervals.merge_intervals(df, ["k"]),
        [
            ("s", seq, to_date(run[0]), to_date(run[-1]))
            for seq, run in enumerate(runs, 1)
        ],
    )
    assert_rows_equal(
        intervals.find_gaps(df, ["k"]),
        [
            ("s", seq, to_date(a[-1] + 1), to_date(b[0] - 1))
            for seq, (a, b) in enumerate(pairwise(runs), 1)
        ],
    )
    resolved_rows = intervals.resolve_overlaps(df, ["k"], col("n")).collect()
    day_assignments = [
        (page * 64 + bit, r.winner)
        for r in resolved_rows
        for page in range(r.page, r.page + r.n_pages)
        for bit in range(64)
        if r.days >> bit & 1
    ]
    assert sorted(day_assignments) == sorted(interval_by_day.items())


def test_interval_ending_at_max_date_avoids_row_explosion(spark):
    doses = [("2020-01-01", "9999-12-31", 2.0), ("3000-01-01", "3000-01-10", 5.0)]
    ex = make_domain_df(
        spark,
        "ex",
        [dict(zip(["exstdtc", "exendtc", "exdose"], d), usubjid="s") for d in doses],
    )
    assert (
        intervals.resolve_overlaps(
            get_dosing_intervals(ex), ["usubjid"], col("rec_no")
        ).count()
        <= 8
    )

    n_days = (date.max - date(2020, 1, 1)).days + 1
    total_dose = 2.0 * (n_days - 10) + 5.0 * 10
    expected = (
        "s",
        date(2020, 1, 1),
        date.max,
        n_days,
        total_dose,
        total_dose / n_days,
    )
    assert_rows_equal(summarise_exposure(ex), [expected])
    onsets = ["2019-12-31", "3000-01-10", "3000-01-11", "9999-12-31"]
    ae = make_domain_df(
        spark, "ae", [{"usubjid": "s", "aestdtc": onset} for onset in onsets]
    )
    result_df = add_dose_at_onset(ae, ex).select("rec_no", "exdose")
    assert_rows_equal(result_df, [(1, None), (2, 5.0), (3, 2.0), (4, 2.0)])


def test_hot_key_limit_scales_with_shuffle_partitions(spark, configure):
    keys_df = spark.range(1000).select((col("id") % 100).alias("k"))
    for n_partitions, n_hot_keys in [(2, 8), (50, 100)]:
        configure(
            {
                "spark.trialframe.hotKeyRows": 3,
                "spark.sql.shuffle.partitions": n_partitions,
            }
        )
        assert len(find_hot_keys(keys_df, ["k"]).weights) == n_hot_keys


def test_connected_components_on_chains_cycles_and_stars(spark):
    cycle_nodes = Random(1).sample(range(1000, 1200), 200)
    paths = [list(range(150)), cycle_nodes + cycle_nodes[:1], [500, 500]]
    edges = [edge for nodes in paths for edge in pairwise(nodes)]
    edges += [(2099, leaf) for leaf in range(2000, 2099)] + edges[:20] + [(7, None)]
    expected = [(n, 0) for n in range(1, 150)] + [(n, 1000) for n in range(1001, 1200)]
    expected += [(n, 2000) for n in range(2001, 2100)]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b"),
        expected,
    )


def test_connected_components_converges_on_long_chain(spark):
    edges_df = spark.range(10_000).withColumn("next", col("id") + 1)
    assert_rows_equal(
        connected_components(edges_df, "id", "next").groupBy("root").count(),
        [(0, 10_000)],
    )


@pytest.mark.parametrize("min_groups", [1, 3])
def test_frequent_pairs_is_exact_with_tiling_and_large_groups(spark, min_groups):
    rng = Random(2)
    baskets = defaultdict(set, everything=set(range(30)))
    for _ in range(150):
        baskets[rng.choice("abcdefghijklmnopqrst")].add(rng.randrange(25))
    item_counts = Counter(item for basket in baskets.values() for item in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in combinations(sorted(basket), 2)
    )
    rows = [(group, item) for group, basket in baskets.items() for item in basket]
    assert_rows_equal(
        frequent_pairs(
            spark.createDataFrame(rows, "g string, i int"), "g", "i", min_groups, 3
        ),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_groups
        ],
    )
