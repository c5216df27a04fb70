"""Render conversations as training texts with a loss mask and parse them back, all in the JVM.

A turn is rendered as ``<turn ROLE>TEXT</turn>`` plus a newline. In roles and texts, ``&``, ``<``
and ``>`` are escaped as entities, which prevents marker injection and keeps rendering reversible.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    flatten,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from tallyhouse.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from tallyhouse.llm.expressions import evaluate_once, running_sums

OPEN = "<turn "
AFTER_ROLE = ">"
CLOSE = "</turn>\n"
ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
TRAINED_ROLE = "assistant"


def format_chats(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Render each conversation as a row of ``conv_id``, ``text``, ``loss_spans`` and ``n_unread``.

    ``records`` has ``conv_id, position, record``, as expected by ``normalize_turns``; a record may
    hold one turn or a whole conversation. ``loss_spans`` are the ``[start, end)`` code point ranges
    of the assistant's messages in ``text``. Each conversation becomes a single training text, so
    it must fit in one row.

    Records are ordered by position, nulls last, with ties broken by role and text. Duplicate rows
    produce duplicate turns, and rows with a null id form one conversation. A record that matches no
    layout adds no turns and is counted in ``n_unread``. Empty input returns no rows.
    """
    sortable_turns = struct(isnull("position"), "position", "turns")
    conversations = (
        normalize_turns(records, layouts)
        .groupBy("conv_id")
        .agg(
            flatten(sort_array(collect_list(sortable_turns))["turns"]).alias("turns"),
            count_if(isnull("layout")).alias("n_unread"),
        )
    )
    rendered = conversations.select(
        "conv_id", "n_unread", transform("turns", _render_turn).alias("turns")
    )
    return rendered.select(
        "conv_id",
        array_join("turns.written", "").alias("text"),
        _loss_spans(col("turns")).alias("loss_spans"),
        "n_unread",
    )


def to_turn_records(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to single-turn JSON records."""
    record = to_json(struct("role", "text"), {"ignoreNullFields": "false"})
    return turns.select(
        "conv_id", col("turn").alias("position"), record.alias("record")
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted conversation into an array of ``role, text`` structs."""

    def parse_turn(rendered: Column) -> Column:
        parts = split(rendered, AFTER_ROLE, 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(
        regexp_extract_all(text, lit(f"{OPEN}([^<]*+){CLOSE}"), 1), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and joined without separators."""
    span_texts = transform(
        loss_spans,
        lambda span: substring(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return unescape(array_join(span_texts, ""))


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums of re-parsed chats to reconcile an export with its source."""
    turns = parse_turns("text").alias("turns")
    loss_text = extract_loss_text(col("text"), col("loss_spans")).alias("loss")
    serialized = transform(
        "turns", lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    return formatted.select("conv_id", "text", turns, loss_text).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
    )


def escape(text: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` as entities so the text can't contain a turn marker."""
    for character, entity in ENTITIES:
        text = replace(text, lit(character), lit(entity))
    return text


def unescape(text: Column) -> Column:
    """Restore the characters replaced by ``escape``."""
    for character, entity in reversed(ENTITIES):
        text = replace(text, lit(entity), lit(character))
    return text


def _render_turn(turn: Column) -> Column:
    def add_markers(body: Column) -> Column:
        rendered = concat(
            lit(OPEN), escape(turn["role"]), lit(AFTER_ROLE), body, lit(CLOSE)
        )
        loss_length = when(turn["role"] == TRAINED_ROLE, length(body))
        return struct(rendered.alias("written"), loss_length.alias("n_trained"))

    return evaluate_once(escape(turn["text"]), add_markers)


def _loss_spans(turns: Column) -> Column:
    def build_spans(offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            end = offsets[index + 1] - len(CLOSE)
            return struct((end - turn["n_trained"]).alias("start"), end.alias("end"))

        return F.filter(
            transform(turns, build_span), lambda span: span["start"].isNotNull()
        )

    return evaluate_once(
        running_sums(transform(turns, lambda turn: length(turn["written"]))),
        build_spans,
    )
