"""Tests for water-filling budget allocation and seeded resampling."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pytest import approx

from tallyhouse.llm.mixing import plan_mix, water_fill, weights_by_name
from tests.building import collect_sorted_rows
from tests.llm.building import documents


def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(spark):
    sources_df = spark.sql(
        """VALUES ('a', 10, 5.0D), ('b', 100, 2.0D), ('c', 880, 1.0D), ('d', 10, 0.0D)
        AS sources(source, source_size, weight)"""
    )
    for budget_share, expected in {
        1.0: [30, 300, 670, 0],
        9.0: [30, 300, 2640, 0],
    }.items():
        actual = collect_sorted_rows(
            water_fill(sources_df, budget_share, 3), "source", "target"
        )
        assert [target for _, target in actual] == approx(expected)


def test_large_sources_meet_targets_and_sampling_is_deterministic_per_seed(spark):
    sources = ["web"] * 4 + ["books", None]
    rows = [{"text": "w " * (i % 23), "source": sources[i % 6]} for i in range(3000)]
    docs_df = documents(spark, rows)
    weight_fn = weights_by_name({"books": 1.5, None: 9}, default=1)
    plan_df = plan_mix(docs_df, weight_fn)
    totals_df = plan_df.groupBy("source", "target").agg(
        F.sum(col("copies") * col("size")), F.min("copies"), F.max("copies")
    )
    rows = collect_sorted_rows(totals_df)
    assert [row[3:] for row in rows] == [(3, 3), (1, 2), (0, 1)]
    assert all(abs(sampled_size - target) <= 1 for _, target, sampled_size, *_ in rows)

    repartitioned_df = plan_mix(docs_df.repartition(7), weight_fn)
    reseeded_df = plan_mix(docs_df, weight_fn, seed=1)
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(df, "key.doc_id", "copies")
        for df in (plan_df, repartitioned_df, reseeded_df)
    )
    assert baseline == repartitioned != reseeded
