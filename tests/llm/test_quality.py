"""Tests for quantile sketches and the quality thresholds derived from them."""

import numpy as np
import pyarrow as pa
from pytest import approx

from tallyhouse.llm.quality import assess_quality, filter_by_quality
from tallyhouse.llm.quantile_sketch import (
    RELATIVE_ERROR,
    estimate_quantiles,
    build_sketch,
)
from tests.building import get_physical_plan, collect_sorted_rows
from tests.llm.building import documents, generate_text


def test_merged_sketches_estimate_global_quantiles(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(0).lognormal(0, 3, 2700)]
    )
    df = spark.createDataFrame(pa.table({"part": np.arange(3000) % 7, "value": values}))
    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.99}
    count, *estimates = estimate_quantiles(
        build_sketch(df, ["part"], "value"), [], quantiles
    ).first()
    expected = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert count == 3000 and estimates == approx(expected, rel=RELATIVE_ERROR)


def test_quality_thresholds_adapt_to_language_and_source(spark):
    def create_rows(lang, source, texts):
        return [{"lang": lang, "source": source, "text": text} for text in texts]

    def generate_code(seed):
        return generate_text(seed, 80).replace(" ", "$ ", 30)

    long_words = generate_text("probe", 80, (5, 6))
    docs_df = documents(
        spark,
        create_rows("en", "news", [generate_code("probe"), long_words])
        + create_rows("en", "tiny", [long_words])
        + create_rows("fi", "tiny", [long_words])
        + create_rows(
            "en", "code", [generate_code("probe"), *map(generate_code, range(50))]
        )
        + create_rows("en", "news", [generate_text(seed, 80) for seed in range(200)])
        + create_rows(
            "fi", None, [generate_text(seed, 80, (5, 6)) for seed in range(50)]
        ),
    )
    assert collect_sorted_rows(
        assess_quality(docs_df).filter("NOT kept"), "doc_id", "failed_rules"
    ) == [
        (0, ["symbols"]),
        (1, ["word_length"]),
        (2, ["word_length"]),
    ]
    filtered_df = filter_by_quality(docs_df)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.filter("doc_id > 2")
    )
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
