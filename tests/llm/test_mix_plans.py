"""Tests for shuffles in the physical plan of source mixing."""

import re

from pyspark.sql.functions import col, lit, repeat, when

from tallyhouse.llm.mixing import DOCUMENTS_PER_BUCKET, mix, plan_mix, weights_by_name
from tallyhouse.operators import joins
from tests.building import get_physical_plan, collect_sorted_rows


def test_mix_does_not_shuffle_texts_above_broadcast_threshold(spark, monkeypatch):
    docs_df = spark.range(20 * DOCUMENTS_PER_BUCKET).select(
        col("id").alias("doc_id"),
        repeat(lit("word "), (col("id") % 7).cast("int")).alias("text"),
        when(col("id") % 3 > 0, "web").alias("source"),
    )
    weight_fn = weights_by_name({"web": 1, None: 1})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 3 * DOCUMENTS_PER_BUCKET)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        mixed_df = mix(docs_df, weight_fn, seed=3)
        assert not re.search(r"\bExchange", get_physical_plan(mixed_df))
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
        expected = collect_sorted_rows(
            plan_mix(docs_df, weight_fn, seed=3).filter("copies > 0"),
            "key.doc_id",
            "copies",
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert collect_sorted_rows(mixed_df.groupBy("doc_id").count()) == expected
