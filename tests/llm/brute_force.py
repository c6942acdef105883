"""Reference implementations of the text operators, using brute force or the upstream tokenizer libraries."""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Sequence
from hashlib import sha256
from itertools import combinations, groupby
from pathlib import Path

import tiktoken

from nestegg.llm.byte_bpe import SPLIT_PATTERN

Rows = Sequence[tuple[int | None, str | None]]


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def build_tiktoken_encoding(ranks: Path | dict[bytes, int]) -> tiktoken.Encoding:
    if isinstance(ranks, Path):
        lines = map(bytes.split, ranks.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def find_consecutive_runs(positions: set[int]) -> tuple[tuple[int, int], ...]:
    groups = [
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return tuple((run[0], run[-1] + 1) for run in groups)


def ngrams(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def contamination(
    texts: Sequence[str | None], benchmark_items: Rows, width: int = 10
) -> list[tuple]:
    """Return the word count, contaminated word spans and matched benchmark item IDs for each text."""

    def split_words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in benchmark_items:
        for ngram in (
            ngrams(words, min(width, len(words)))
            if (words := split_words(text))
            else ()
        ):
            ids_by_ngram.setdefault(ngram, set()).add(item_id)
    widths, results = set(map(len, ids_by_ngram)), []
    for words in map(split_words, texts):
        matches = [
            (pos, ngram)
            for size in widths
            for pos, ngram in enumerate(ngrams(words, size))
            if ngram in ids_by_ngram
        ]
        matched_positions = {
            pos + offset for pos, ngram in matches for offset in range(len(ngram))
        }
        matched_ids = {
            str(item_id)
            for _, ngram in matches
            for item_id in ids_by_ngram[ngram]
            if item_id is not None
        }
        results.append(
            (
                len(words),
                find_consecutive_runs(matched_positions),
                tuple(sorted(matched_ids)),
            )
        )
    return results


def find_repeated_runs(texts: Sequence[str | None], width: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    hashes_per_doc = [
        [hash(data[pos : pos + width]) for pos in range(len(data) - width + 1)]
        for data in encoded
    ]
    counts = Counter(window_hash for hashes in hashes_per_doc for window_hash in hashes)
    results = []
    for hashes in hashes_per_doc:
        mask = bytearray(len(hashes) + width)
        for pos in (
            pos for pos, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            mask[pos : pos + width] = b"x" * width
        results.append(tuple(run.span() for run in re.finditer(b"x+", mask)))
    return results


def find_repeated_word_runs(texts: Sequence[str | None], width: int) -> list[tuple]:
    ngrams_per_doc = [
        ngrams(re.findall(r"[^\x20\x09-\x0D]+", text or ""), width) for text in texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams_per_doc for ngram in doc_ngrams)
    starts_per_doc = (
        [pos for pos, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        for doc_ngrams in ngrams_per_doc
    )
    return [
        find_consecutive_runs(
            {pos + offset for pos in starts for offset in range(width)}
        )
        for starts in starts_per_doc
    ]


def remove_runs(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def near_duplicate_groups(
    rows: Rows, threshold_percent: int, width: int = 5
) -> list[tuple]:
    """Return each row's ID, shingle count, connected component and whether it survives deduplication."""
    words_per_doc = [
        re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)) for _, text in rows
    ]
    shingle_sets = [
        set(map(hash, ngrams(words, min(width, len(words))))) if words else set()
        for words in words_per_doc
    ]
    labels = list(range(len(rows)))
    for i, j in combinations(
        [index for index, shingles in enumerate(shingle_sets) if shingles], 2
    ):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if labels[i] != labels[j] and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    min_ids: dict[int, int] = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_ids[label] = min(doc_id, min_ids.get(label, doc_id))
    return [
        (doc_id, len(shingles), min_ids.get(label), doc_id == min_ids.get(label))
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    ]


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words covered by repeated 8-grams."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    counts = Counter(ngrams(words, 8))
    repeated_positions = {
        pos + offset
        for pos, ngram in enumerate(ngrams(words, 8))
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def evaluate_url_rules(
    url: str | None, rules: Sequence[tuple[str, str]]
) -> tuple[str, str, str | None, str]:
    """Evaluate every rule against ``url`` and return the host, path, longest matching rule and verdict."""
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = address.partition("/")
    host, path = lower_ascii(host), slash + path

    def matches_rule(rule: str) -> bool:
        rule_host, slash, rule_path = (
            re.escape(part).replace(r"\*", ".*") for part in rule.partition("/")
        )
        in_domain = re.fullmatch(rf"(.*\.)?{lower_ascii(rule_host)}", host, re.DOTALL)
        return bool(in_domain and re.match(slash + rule_path, path, re.DOTALL))

    matching_rules = [
        (len(rule), verdict, rule) for verdict, rule in rules if matches_rule(rule)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict
