"""Tests for PII detection, bootstrapping and redaction. All addresses and numbers are synthetic."""

import random
import re

from pyspark.sql.functions import col, lit

from tallyhouse.llm.mentions import PII_FORMATS, extract_mentions
from tallyhouse.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tallyhouse.operators import joins
from tests.building import get_physical_plan
from tests.llm import brute_force
from tests.llm.building import documents


def learned(spark, texts, config):
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in find_personal_data(documents(spark, texts), config).collect()
        for span in row.spans
        if span.learned
    }


def test_linear_time_regexes_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"a@.-+ (\n🪁",
        "a@b.c",
        "0",
        "25",
        "256",
        "1.2",
        "0.00.",
        "4111 1111",
        "1111",
        "+49",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        "4111 1111 1111 1111",
        "1.2.3.4 " * 20_000,
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
    ]
    mentions_df = (
        documents(spark, texts)
        .repartition(4)
        .select("doc_id", extract_mentions(col("text")))
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mentions_df))
    for doc_id, mentions in mentions_df.collect():
        spans = [
            f"{k}:{m.start}:{m.end}"
            for k in PII_FORMATS
            for m in mentions
            if m.kind == k
        ]
        assert (
            brute_force.sha256(",".join(spans))
            == brute_force.detect_pii(texts[doc_id])[-1]
        )


def test_bootstrapping_finds_new_identifiers_each_iteration(spark, monkeypatch):
    local_numbers = [f"555 01{i:02}" for i in range(9)]
    texts = [f"🪁 please call me: +1 (202) 555-01{i:02} today" for i in range(40)]
    texts += [
        f"Call me {number}. Or else, hotline {number}" for number in local_numbers[:8]
    ]
    texts += [
        f"Hotline: {local_numbers[8]}",
        "order 2024-0001 of the 1234567 items",
        "call me maybe",
    ]
    texts += [f"the user{i}@example.org " + "the end " * 30 for i in range(9)]
    first_iteration = {("phone", number) for number in local_numbers[:8]}
    assert learned(spark, texts, BootstrapConfig(iterations=1)) == first_iteration
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert learned(spark, texts, BootstrapConfig()) == first_iteration | {
        ("phone", local_numbers[8])
    }


def test_no_pattern_is_learned_from_duplicates_of_one_seed(spark):
    texts = ["server 192.0.2.1"] * 20 + ["server build-20240"]
    assert learned(spark, texts, BootstrapConfig(iterations=1)) == set()


def test_redact_masks_all_spans_and_preserves_rows_and_columns(spark):
    cases = [
        ("🪁 ada@example.org, 192.0.2.1 é", "🪁 [EMAIL], [IP] é"),
        ("root@192.0.2.1.example.org left", "[EMAIL] left"),
        ("4111 1111 1111 1111", "[CARD]"),
        ("192.0.2.7; " * 2_000, "[IP]; " * 2_000),
        *((text, text) for text in ("nothing here", "", None)),
    ]
    rows = [
        {"doc_id": None, "text": text, "source": expected} for text, expected in cases
    ] * 2
    docs_df = documents(spark, rows).withColumns({"spans": lit("extra"), "key": lit(1)})
    result_df = redact(docs_df, BootstrapConfig(iterations=1))
    assert result_df.columns == docs_df.columns and not re.search(
        "Python|Pandas|Arrow", get_physical_plan(result_df)
    )
    redacted_rows = result_df.collect()
    assert len(redacted_rows) == len(rows)
    assert all(row.text == row.source and row.spans == "extra" for row in redacted_rows)
    assert redact(docs_df.limit(0), BootstrapConfig(iterations=1)).isEmpty()
