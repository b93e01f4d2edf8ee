"""The structures that tasks build, against their definitions."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlake.llm.arrays import slice_by_size, merge_intervals, lengths_to_offsets
from claimlake.llm.run_length_index import RunLengthIndex
from claimlake.llm.substring_dedup import rolling_hashes
from claimlake.llm.suffixes import build_suffix_array, concat_with_sentinels
from claimlake.llm.words import ALPHANUMERIC, CASE_SENSITIVE, LOWER_CASED, split_words
from tests.llm import brute_force

no_deadline = settings(deadline=None, database=None)
repetitive_strings = st.lists(
    st.text("ab\x00", max_size=25).map(str.encode), min_size=1, max_size=5
)


@no_deadline
@given(
    st.lists(st.none() | st.text("aZ9É_ \t\n\x0b\x1c\x00 -", max_size=12), max_size=5)
)
def test_words_follow_their_rules(texts):
    binary = pa.array(texts, pa.string()).cast(pa.binary())
    for rule, expected in (
        (CASE_SENSITIVE, [brute_force.split_on_whitespace(text) for text in texts]),
        (
            LOWER_CASED,
            [
                brute_force.split_on_whitespace(brute_force.lower(text))
                for text in texts
            ],
        ),
        (ALPHANUMERIC, [brute_force.tokenize_normalized(text) for text in texts]),
    ):
        words = split_words(binary, rule)
        codes, vocabulary = words.encode()
        assert [
            word.decode()[:-1] for word in vocabulary.take(codes).to_pylist()
        ] == sum(expected, [])
        assert words.counts.tolist() == [len(part) for part in expected]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_intervals_merge_where_they_overlap_or_touch(spans):
    owners, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    expected = [
        (owner, *interval)
        for owner in range(3)
        for interval in brute_force.to_intervals(
            [
                any(
                    one == owner and start <= at < start + length
                    for one, start, length in spans
                )
                for at in range(30)
            ]
        )
    ]
    assert list(zip(*merge_intervals(owners, starts, starts + lengths))) == expected


def test_an_element_over_the_limit_is_a_slice_by_itself():
    assert list(slice_by_size(np.array([2, 3, 9, 1, 4]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


@no_deadline
@given(repetitive_strings, st.sampled_from([0, 1 << 24]))
def test_the_suffix_array_sorts_the_suffixes(strings, large_alphabet):
    symbols = (
        np.frombuffer(b"".join(strings), np.uint8).astype(np.int32) + large_alphabet
    )
    shard = concat_with_sentinels(
        symbols, lengths_to_offsets([len(string) for string in strings])
    )
    assert build_suffix_array(shard).tolist() == sorted(
        range(len(shard)), key=lambda at: shard[at:].tolist()
    )


def build_index(strings: list[bytes], copies: list[int]) -> RunLengthIndex:
    lengths = np.array([len(string) for string in strings])
    return RunLengthIndex(
        np.frombuffer(b"".join(strings), np.uint8), lengths, np.array(copies)
    )


@no_deadline
@given(
    repetitive_strings,
    st.lists(st.sampled_from([1, 1, 1, 2, 10**12]), min_size=5, max_size=5),
)
def test_matching_statistics_are_the_longest_matches_elsewhere(strings, copies):
    suffixes = [
        (string[at:], count)
        for string, count in zip(strings, copies)
        for at in range(len(string))
    ]
    expected = [
        max(
            len(os.path.commonprefix([own, other])) * (at != place or count > 1)
            for at, (other, _) in enumerate(suffixes)
        )
        for place, (own, count) in enumerate(suffixes)
    ]
    assert (
        build_index(strings, copies[: len(strings)]).matching_statistics().tolist()
        == expected
    )


def test_near_copies_add_few_runs():
    text = np.random.default_rng(0).integers(97, 123, 2000, np.uint8).tobytes()
    edited = [text[:at] + b"#" + text[at + 1 :] for at in range(0, 2000, 40)]
    assert build_index([text], [1000]).run_count == build_index([text], [1]).run_count
    assert build_index(edited, [1] * len(edited)).run_count < 1.3 * len(text)


def test_rolling_hashes_are_the_polynomials_of_their_windows():
    values = np.random.default_rng(0).integers(0, 2**64, 30, np.uint64)
    base = 0x1234567
    runs = brute_force.windows(values.tolist(), 7)
    expected = [
        sum(value * base**at for at, value in enumerate(run)) % 2**64 for run in runs
    ]
    assert rolling_hashes(values, np.arange(len(runs)), 7, base).tolist() == expected
