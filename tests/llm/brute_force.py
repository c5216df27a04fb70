"""Brute-force reference implementations of the corpus reports in pure Python."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter
from fractions import Fraction
from itertools import combinations

WHITESPACE = " \t\n\v\f\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def held_out(doc_id: int | None, n_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == 2


def compute_quality_signals(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = get_ngrams(tokens, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def shingles(text: str | None) -> frozenset:
    tokens = words(lower(text))
    return frozenset(get_ngrams(tokens, min(len(tokens), 5)) if tokens else [])


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def is_near_duplicate(left: frozenset, right: frozenset) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= 80 * (len(left) + len(right) - overlap)


def find_near_duplicate_classes(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    labels = find_connected_components(
        shingle_sets,
        (
            p
            for p in combinations(shingle_sets, 2)
            if is_near_duplicate(*map(shingle_sets.get, p))
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    ]


def count_near_duplicates(texts: dict[int, str | None]) -> Counter:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = (
        pair
        for pair in combinations(shingle_sets, 2)
        if is_near_duplicate(*map(shingle_sets.get, pair))
    )
    return Counter(doc_id for edge in edges for doc_id in edge)


def compute_unigram_scores(docs: list[tuple]) -> list[tuple]:
    tokenized = [(doc_id, [*words(lower(text)), None]) for doc_id, text in docs]
    counts = Counter(
        t for doc_id, tokens in tokenized if not held_out(doc_id, 7) for t in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            held_out(doc_id, 7),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
            ),
        )
        for doc_id, tokens in tokenized
    ]


def find_shared_lines(docs: list[tuple], min_documents: int = 10) -> list[tuple]:
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in docs]
    doc_freq = Counter(
        k
        for _, lines in doc_lines
        for k in {lower(x.strip(WHITESPACE)) for x in lines}
        if k
    )
    results = []
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for line in lines
            if doc_freq[lower(line.strip(WHITESPACE))] < min_documents
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                sha256("\n".join(retained_lines)),
            )
        )
    return results


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_valid_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def detect_pii(text: str | None) -> tuple:
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in _PII_PATTERNS.items()
    ]
    return *map(len, spans_by_kind), sha256(
        ",".join(span for spans in spans_by_kind for span in spans)
    )


def compute_contamination(
    docs: list[tuple], benchmark_items: list[tuple]
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in benchmark_items:
        tokens = tokenize(text)
        for ngram in get_ngrams(tokens, min(len(tokens), 13)) if tokens else []:
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)

    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in docs:
        tokens, matched_positions, matched_ids = tokenize(text), set(), set()
        for start, ngram in (
            pair for n in ngram_sizes for pair in enumerate(get_ngrams(tokens, n))
        ):
            if ngram in item_ids_by_ngram:
                matched_positions.update(range(start, start + len(ngram)))
                matched_ids |= item_ids_by_ngram[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        is_contaminated = len(matched_positions) > 0 and 20 * len(
            matched_positions
        ) >= len(tokens)
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                len(matched_ids),
                digest,
                is_contaminated,
            )
        )
    return results


def compute_mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped: dict = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            s: Fraction(remaining_budget * w, uncapped_weight)
            for s, w in weights.items()
            if s not in capped
        }
        newly_capped = {
            s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in (capped | shares).items()
            }
        capped |= newly_capped


def compute_chat_digests(rows: list[tuple]) -> list[tuple]:
    chats: dict = {}
    for conv_id, turn, role, text in rows:
        chats.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    results = []
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        results.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return results
