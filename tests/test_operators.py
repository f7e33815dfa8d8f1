"""Tests for the generic DataFrame operators, checked against plain Python and NumPy."""

from __future__ import annotations

from collections import Counter
from functools import partial
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwing.errors import InvalidInputError
from claimwing.operators import ordered, quantiles, sampling
from claimwing.operators.frames import collect_bounded, create_small_dataframe
from claimwing.operators.lookup import Lookup, get_broadcast_threshold
from claimwing.operators.profile import profile_columns
from claimwing.operators.top import keep_first_per_key, top_n_per_group
from tests.helpers import assert_same_rows, column, get_physical_plan, session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
QUANTILES = (0.0, 0.5, 0.95, 1.0)


def largest_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(("kind", "value"), [("string", "text"), ("double", 1.5)])
def test_keep_first_per_key_keeps_whole_rows_and_aggregates_before_shuffle(
    spark, kind, value
):
    df = create_small_dataframe(
        spark,
        [(None, 2, value), (None, 1, None), ("k", 3, value)],
        f"key string, id int, `a.b` {kind}",
    )
    deduplicated_df = keep_first_per_key(df, ["key"], "id")
    assert (
        "partial" in get_physical_plan(deduplicated_df).partition("Exchange")[2].lower()
    )
    assert_same_rows(deduplicated_df.collect(), [(None, 1, None), ("k", 3, value)])


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("g", F.col("id") % 2), ["g"], [F.desc("id")], 2
    )
    assert "Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df.collect(), [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "ids")) == 5
    with pytest.raises(InvalidInputError, match="at most 4 ids"):
        collect_bounded(spark.range(5), 4, "ids")


@pytest.mark.parametrize(
    ("setting", "n_bytes"),
    [("-1", -1), ("2048", 2048), ("10485760b", 10 << 20), ("1GB", 1 << 30)],
)
def test_get_broadcast_threshold_parses_size_strings(spark, setting, n_bytes):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == n_bytes


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark):
    facts_df = spark.range(10).withColumn("key", F.col("id"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        for length, is_salted in ((10, False), (10_000, True)):
            lookup_df = create_small_dataframe(
                spark, [(1, "x" * length), (2, "y" * length)], "key bigint, text string"
            )
            lookup = Lookup.measure(lookup_df)
            assert (
                "_salt"
                in get_physical_plan(lookup.attach(facts_df, ["key"], spread_by="id"))
            ) == is_salted


@pytest.mark.parametrize("hot_key", [0, None])
def test_large_lookup_salts_hot_key_and_preserves_all_rows(spark, hot_key):
    facts_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    )
    with session_settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        lookup = Lookup.measure(
            spark.range(10_000).select(
                F.col("id").alias("key"), (-F.col("id")).alias("found")
            )
        )
        joined_df = lookup.attach(facts_df, ["key"], spread_by="id").checkpoint()
    assert largest_partition_fraction(joined_df) < 0.3
    assert joined_df.count() == 30_000
    assert joined_df.filter(
        ~F.col("found").eqNullSafe(F.when(F.col("key") < 10_000, -F.col("key")))
    ).isEmpty()


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("cuts", [[], [3.0], [-1.0, 2.5, 7.0, 99.0]])
def test_running_totals_are_independent_of_range_boundaries(spark, cuts, descending):
    rows = [
        (group, float(value), value + 1)
        for group in "ab"
        for value in range(10)
        if group == "a" or value % 3
    ]
    sign = -1 if descending else 1
    expected = [
        (
            g,
            v,
            n,
            sum(m for h, w, m in rows if h == g and sign * w <= sign * v),
            sum(m for h, _, m in rows if h == g),
        )
        for g, v, n in rows
    ]
    counts_df = create_small_dataframe(spark, rows, "g string, v double, n bigint")
    totals_df = ordered.with_running_totals(
        counts_df, ["g"], "v", ["n"], cuts, descending=descending
    )
    assert_same_rows(totals_df.collect(), expected)


def test_range_boundaries_balance_tightly_clustered_values(spark):
    clustered_df = spark.range(20_000).select(
        (0.5 + F.pow(F.col("id"), 3) * 1e-22).alias("v")
    )
    sizes_df = (
        ordered.with_slice(
            clustered_df, "v", ordered.estimate_range_boundaries(clustered_df, "v")
        )
        .groupBy(ordered.SLICE_COLUMN)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 20_000 / 16


def test_number_rows_is_consecutive_across_partitions_in_code_point_order(spark):
    words = [
        "",
        " ",
        "A",
        "a",
        "é",
        "￮",
        "\U0001f6eb",
        *[f"same prefix {i}" for i in range(200)],
    ]
    df = create_small_dataframe(
        spark,
        [(group, word) for group in (1, 2) for word in words],
        "g int, word string",
    )
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_rows = ordered.number_rows(df, ["g"], ["word"], "n").collect()
    assert_same_rows(
        numbered_rows,
        [(g, word, n) for g in (1, 2) for n, word in enumerate(sorted(words), start=1)],
    )


@pytest.mark.parametrize(
    "rank",
    [quantiles.ranked_values, partial(quantiles.ranked_near, quantiles=QUANTILES)],
)
def test_quantiles_match_numpy(spark, rank):
    rng = Random(1)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "tied": [3.0] * 50 + [9.0],
        "many": [rng.gauss() for _ in range(500)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    ranked_df = rank(
        create_small_dataframe(spark, rows, "g string, v double"), ["g"], F.col("v")
    )
    expected = [
        (name, 1, np.mean(values), *np.quantile(values, QUANTILES).tolist())
        for name, values in groups.items()
    ]
    agg_exprs = (
        quantiles.count_where(F.isnull("value")),
        quantiles.mean_of(F.col("value")),
    )
    actual = (
        ranked_df.groupBy("g")
        .agg(*agg_exprs, *map(quantiles.quantile, QUANTILES))
        .collect()
    )
    assert_same_rows(actual, [*expected, ("none", 1, *[None] * 5)])


def test_profile_distinguishes_large_integers_but_not_signed_zeros(spark):
    df = create_small_dataframe(
        spark,
        [(2**60, 0.0), (2**60 + 1, -0.0), (None, float("nan"))],
        "big bigint, zero double",
    )
    profile_df = profile_columns(df, df.columns).select(
        "column_name", "n_missing", "n_distinct"
    )
    assert_same_rows(profile_df.collect(), [("big", 1, 2), ("zero", 1, 1)])


def test_sample_is_independent_of_partitioning(spark):
    def collect_sample(n_partitions, seed):
        return sampling.sample_exactly(
            spark.range(5000, numPartitions=n_partitions), "id", 100, seed
        ).collect()

    assert collect_sample(1, 42) == collect_sample(7, 42) != collect_sample(7, 43)
    assert np.mean(collect_sample(3, 42)) == pytest.approx(2500, abs=500)


def test_permutation_uses_each_row_exactly_once(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        permuted_rows = sampling.with_permuted_columns(
            spark.range(500), "id", ["id"], 42
        ).collect()
    assert (
        sorted(row.id for row in permuted_rows)
        == sorted(row.donor.id for row in permuted_rows)
        == list(range(500))
    )
    assert (
        abs(
            np.corrcoef(
                [(row.id, row.donor.id) for row in permuted_rows], rowvar=False
            )[0, 1]
        )
        < 0.15
    )


def test_stratified_split_preserves_class_proportions(spark):
    class_sizes = {0: 200_000, 1: 31, 2: 1}
    fractions = {"a": 0.7, "b": 0.15, "c": 0.15}
    label = F.when(F.col("id") < 200_000, 0).when(F.col("id") < 200_031, 1).otherwise(2)
    df = spark.range(sum(class_sizes.values())).withColumn("label", label)
    split_col = sampling.assign_stratified_split(
        df, "id", "label", df.select("label").distinct().count(), fractions, 42
    )
    counts = Counter(
        {
            (label, name): n
            for label, name, n in df.groupBy("label", split_col).count().collect()
        }
    )
    for label, n in class_sizes.items():
        assert all(
            abs(counts[label, name] - fraction * n) <= 1
            for name, fraction in fractions.items()
        )
