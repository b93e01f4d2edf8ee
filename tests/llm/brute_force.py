"""Brute-force reference implementations of the text operators in plain Python."""

import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
from xxhash import xxh64_intdigest

from tests.llm.corpus import Rows


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def to_intervals(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(group)
        for value, group in groupby(range(len(mask)), mask.__getitem__)
        if value
    )
    return [(run[0], run[-1] + 1) for run in runs]


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = split_on_whitespace(lower(text))
    shingles = windows(words, min(shingle_words, len(words))) if words else []
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def simhash_groups(
    rows: Rows, shingle_words: int = 3, distance: int = 2
) -> list[tuple]:
    """Return (doc_id, unsigned fingerprint, component_id) for each document."""
    fingerprints = [simhash(text, shingle_words) for _, text in rows]
    groups: list[set[int]] = []
    for value in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= distance for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    component_ids = {}
    for group in groups:
        doc_ids = [
            doc_id
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in group and doc_id is not None
        ]
        component_ids.update(dict.fromkeys(group, min(doc_ids, default=None)))
    return [
        (doc_id, value, component_ids[value])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def contamination(rows: Rows, items: Rows, window: int = 10) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, item_ids) for each document."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tuple(tokenize_normalized(text))
        for ngram in windows(words, min(window, len(words))) if words else []:
            ngram_index[ngram].add(item_id)
    results, sizes = [], set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tuple(tokenize_normalized(text))
        hit_positions = set()
        item_ids = set()
        for size in sizes:
            for start, ngram in enumerate(windows(words, size)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[ngram]
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return results


def repeated_windows(rows: Rows, window: int = 50) -> list[tuple]:
    """Return (doc_id, n_words, n_removed, removed intervals, kept words) for each document."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in windows(tuple(split_on_whitespace(text)), window):
            first_doc_ids.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        words = tuple(split_on_whitespace(text))
        removed_mask = [False] * len(words)
        for start, ngram in enumerate(windows(words, window)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed_mask[start : start + window] = [True] * window
        kept_words = [
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        ]
        results.append(
            (
                doc_id,
                len(words),
                sum(removed_mask),
                to_intervals(removed_mask),
                kept_words,
            )
        )
    return results


def long_repeats(rows: Rows, window: int = 400) -> list[tuple]:
    """Return (doc_id, n_bytes, n_removed, removed spans, kept bytes) for each document."""
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(ngram) for content in contents for ngram in windows(content, window)
    )
    results = []
    for (doc_id, _), content in zip(rows, contents):
        removed_mask = np.zeros(len(content), bool)
        for start, ngram in enumerate(windows(content, window)):
            if counts[hash(ngram)] > 1:
                removed_mask[start : start + window] = True
        kept_bytes = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        results.append(
            (
                doc_id,
                len(content),
                int(removed_mask.sum()),
                to_intervals(removed_mask.tolist()),
                kept_bytes,
            )
        )
    return results


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )
    return any(
        within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def duplicate_lines(
    rows: Rows, max_edits: int = 1, min_length: int = 20
) -> list[tuple]:
    """Return (doc_id, kept text, removed line numbers) for each document. Assumes one distinct text per ID."""
    seen, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_lines = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(line.strip(" \t\r\x0b\x0c") for line in lines):
            edit_limits = (
                max_edits if min(len(line), len(other)) >= min_length else 0
                for other in seen
            )
            if line and any(
                within_edit_distance(line, other, limit)
                for other, limit in zip(seen, edit_limits)
            ):
                removed_lines.append(line_no)
            seen += [line] if line else []
        kept_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed_lines
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else kept_text,
            removed_lines,
        )
    return [results[row] for row in rows]


def find_phrase_positions(text: str | None, phrase: str) -> list[int]:
    phrase_words = phrase.split()
    return [
        start
        for start, ngram in enumerate(
            windows(tokenize_normalized(text), len(phrase_words))
        )
        if ngram == phrase_words
    ]
