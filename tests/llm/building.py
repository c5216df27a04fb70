"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import create_arrow_table

DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = """key row size count kept signals limits rule n_words score toxic node component digest
    shingle lines dropped position window start words number spans copies epoch target weight
    draw block shard item_id""".split()
TABLE_TYPES = {
    "documents": DOCUMENT_TYPES | dict.fromkeys(CONFLICTING_COLUMNS, "string"),
    "labels": {"doc_id": "bigint", "toxic": "int", "text": "string"},
    "benchmark": {"item_id": "bigint", "text": "string", "doc_id": "bigint"},
}
SYLLABLES = "ka lo mi ne su ta ri vo pe du ya zi é ßa".split()


def generate_text(
    seed: object, n_words: int, syllable_counts: tuple[int, ...] = (2, 3)
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    lengths = (rng.choice(syllable_counts) for _ in range(n_words))
    return " ".join("".join(rng.choices(SYLLABLES, k=length)) for length in lengths)


def documents(spark: SparkSession, rows: Iterable[dict | str | None]) -> DataFrame:
    """Create a documents DataFrame from texts or row dicts. IDs default to the 0-based index."""
    records = [
        {"doc_id": i} | (row if isinstance(row, dict) else {"text": row})
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(create_arrow_table(records, DOCUMENT_TYPES))


def write_corpus(corpus_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the corpus tables to a directory as Parquet. Omitted tables are written empty."""
    corpus_dir.mkdir(exist_ok=True)
    for name, types in TABLE_TYPES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), types),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_table_rows(corpus_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of row tuples."""
    rows = pq.read_table(
        f"{corpus_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def odd_corpus() -> dict[str, list[dict]]:
    """Build an edge-case corpus.

    Covers nulls in every column, empty and very long texts, ties, duplicates and column name
    collisions.
    """
    item = generate_text("item", 30)
    footer = "All Rights Reserved É"
    texts = [
        *(
            None,
            "",
            " \t\n\n",
            "one",
            "ONE",
            "a b c d",
            "a b c d e",
            "É é\xa0x y \0 🪁\r\n",
        ),
        *(
            generate_text("twin", 80),
            generate_text("twin", 80).replace("ka", "KA"),
            generate_text("twin", 81),
        ),
        *(
            "spam ham " * 60,
            "same line\n" * 30 + generate_text(1, 90),
            generate_text(2, 70).replace(" ", " ## "),
        ),
        f"{generate_text('long', 40_000)}\n{item} ada@example.org\n{footer}",
        "x" * 5_000 + " " + "7" * 4_000 + "\n" * 1_000,
        f"{generate_text(3, 20)} {item.replace(' ', ', ')}!",
        f"{generate_text(4, 247)} {' '.join(item.split()[5:18])}",
        f"{generate_text(5, 248)} {' '.join(item.split()[5:18])}",
        f"{generate_text(6, 60)} {' '.join(item.split()[:12])} short Item, short item <|endoftext|>  it's",
        "🪁 a@b.co+c@d.e-f. 10.0.0.256 1.2.3.4.5.6.7.8 4111-1111 1111 1111, +1 (23) 4567.8",
        *(
            f"{generate_text(n, 60)}\n\n \t{footer.replace('R', 'r', n % 2)}\r\n{footer}"
            for n in range(9)
        ),
        *(f"only nine hold this\n{generate_text(-n, 55)}" for n in range(1, 10)),
    ]
    langs = ["en", "en", None]
    sources = ["b", "B", None, "", "é", "b"]
    rows = [
        {
            "doc_id": 7 * n - 21,
            "text": text,
            "lang": langs[n % 3],
            "source": sources[n % 6],
        }
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[8],
        rows[0],
        {"text": generate_text("nameless", 70)},
        {"source": "wordless"},
    ]
    labels = [row | {"toxic": (0, 1, None)[n % 3]} for n, row in enumerate(rows)]
    items = [
        (10, item),
        *[(9, item)] * 2,
        (2, "SHORT item"),
        (None, "one"),
        (4, None),
        (5, "?"),
    ]
    return {
        "documents": [
            dict.fromkeys(CONFLICTING_COLUMNS, "extra") | row for row in rows
        ],
        "labels": labels,
        "benchmark": [{"item_id": item_id, "text": text} for item_id, text in items],
    }
