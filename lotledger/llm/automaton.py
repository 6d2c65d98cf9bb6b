"""Suffix automaton over a shard of passages, and anchor hashes for sharding texts."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

SEGMENT_TYPE = pa.struct(
    [
        ("anchor", pa.int64()),
        ("content", pa.int64()),
        ("start", pa.int32()),
        ("stop", pa.int32()),
    ]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)


class SuffixAutomaton(NamedTuple):
    """Word-level suffix automaton. A state groups sequences with the same end positions in a shard.

    Fields are indexed by state: ``moves`` holds the transitions by word, ``link`` the suffix link,
    ``longest`` the maximum sequence length, and ``repeated`` whether the sequences are duplicated.
    """

    moves: list[dict[bytes, int]]
    link: list[int]
    longest: list[int]
    repeated: bytes

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """Yield the length of the longest sequence ending at each word that repeats in the shard."""
        transitions, link, max_length, repeated = self
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                length = max_length[state]
            if state := transitions[state].get(word, 0):
                length += 1
                if not repeated[state]:
                    state = link[state]
                    length = max_length[state]
            yield length

    def repeated_spans(
        self, words: Iterable[bytes], min_words: int
    ) -> list[tuple[int, int]]:
        """Return maximal word ranges covered by repeated sequences of at least ``min_words``."""
        lengths = enumerate(self.matching_statistics(words), 1)
        return merge_spans(
            [(stop - length, stop) for stop, length in lengths if length >= min_words]
        )


def build_automaton(passages: Iterable[tuple[bytes, int]]) -> SuffixAutomaton:
    """Build the automaton incrementally from (text, copy count) pairs (Blumer et al., 1985)."""
    transitions = [{}]
    link = [-1]
    max_length = [0]
    duplicate_states = []
    for passage_idx, (text, copies) in enumerate(passages):
        # Separate passages with a leading sentinel word that cannot occur in any text.
        last = 0
        for word in (b" %d" % passage_idx, *text.split()):
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            max_length.append(max_length[state] + 1)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state >= 0 and max_length[target] == max_length[state] + 1:
                link[last] = target
            elif state >= 0:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                link.append(link[target])
                max_length.append(max_length[state] + 1)
                link[target] = link[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = link[state]
            if copies > 1:
                duplicate_states.append(last)
    # The target of a suffix link has more end positions than its source, so it must be repeated.
    repeated = np.zeros(len(transitions), np.uint8)
    repeated[link[1:] + duplicate_states] = 1
    return SuffixAutomaton(transitions, link, max_length, repeated.tobytes())


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping ranges. The input must be sorted by start."""
    merged: list[tuple[int, int]] = []
    for start, stop in spans:
        if not merged or start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = (merged[-1][0], stop)
    return merged


def find_anchor_segments(
    texts: Sequence[bytes], window_size: int, ngram_size: int
) -> pa.ListArray:
    """Split each text into segments of consecutive windows that share an anchor.

    A window's anchor is its smallest word n-gram hash (its minimizer), so identical windows have
    the same anchor regardless of position. A segment holds that ``anchor``, a ``content`` hash, and
    the word range its windows cover. Each window belongs to exactly one segment.
    """
    hashes_by_text = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    bounds = np.cumsum([0, *map(len, hashes_by_text)])
    num_words = int(bounds[-1])
    word_hashes = np.concatenate([*hashes_by_text, np.zeros(window_size, np.uint64)])
    ngrams = np.zeros(num_words + window_size - ngram_size, np.uint64)
    for offset in range(ngram_size):
        ngrams = (
            ngrams + word_hashes[offset : offset + len(ngrams)]
        ) * _HASH_MULTIPLIER

    # Pack the index into the low 32 bits so the minimum also gives the argmin (leftmost on ties).
    minima = ngrams & ~_LOW_32_MASK | np.arange(len(ngrams), dtype=np.uint64)
    covered = 1
    while step := min(covered, window_size - ngram_size + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step

    text_ends = np.repeat(bounds[1:], np.diff(bounds))
    window_starts = np.flatnonzero(np.arange(num_words) + window_size <= text_ends)
    anchor_idx = (minima[window_starts] & _LOW_32_MASK).astype(np.int64)
    changes = np.flatnonzero(np.diff(anchor_idx, prepend=-1, append=-1))
    starts = window_starts[changes[:-1]]
    stops = window_starts[changes[1:] - 1] + window_size
    view = memoryview(word_hashes)
    ranges = zip(starts.tolist(), stops.tolist())
    content_hashes = np.array(
        [xxh3_64_intdigest(view[start:stop]) for start, stop in ranges], np.uint64
    )
    list_offsets = np.searchsorted(starts, bounds).astype(np.int32)
    text_starts = np.repeat(bounds[:-1], np.diff(list_offsets))
    fields = [
        ngrams[anchor_idx[changes[:-1]]].view(np.int64),
        content_hashes.view(np.int64),
    ]
    fields += [
        (starts - text_starts).astype(np.int32),
        (stops - text_starts).astype(np.int32),
    ]
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(fields, type=SEGMENT_TYPE)
    )
