"""A batch BPE tokenizer that produces the same token ids as the ``tokenizers`` library.

The library takes about a microsecond per byte, mostly before any merge. However, no merge crosses
a *safe boundary*, such as the start of the space after a word, and the words between boundaries
repeat. Each batch is therefore split at these boundaries, and only words missing from the task's
cache are passed to the library.

Token ids are passed around as blobs of little-endian unsigned 32-bit integers.
"""

import os
from array import array
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lotledger.llm.batches import split_bytes, flatten_bytes, concat_ranges

ID_BYTES = 4
# A task clears its word cache at this size, estimating 120 bytes per dictionary entry.
_MEMORY_BYTES = 96 * 2**20
_ENTRY_BYTES = 120
_WORDS_PER_CALL = 512
# Byte-level vocabularies use these markers for either a leading space or the end of a word.
_SPACE_MARK, _WORD_END_MARK = "Ġ", "</w>"
_BOUNDARY_PROBE_TEXT = "It's 12,5 km.\nÉté, x.y  z\n\n  end\u00a0 \u2003a\t日本 語.\n"


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a file in the TOKENIZER_DIR directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition. Raise ValueError if its tokens can span a safe boundary."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = tokenizer.to_str()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = _BOUNDARY_PROBE_TEXT + " ".join(added_tokens)
    actual_ids = BatchTokenizer(definition).encode(pa.array([probe]))[0].as_py()
    if (
        actual_ids
        != array("I", tokenizer.encode(probe, add_special_tokens=False).ids).tobytes()
    ):
        raise ValueError(
            f"{path} does not encode words independently of their neighbours."
        )
    return spark.sparkContext.broadcast(definition)


def find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte positions at which UTF-8 texts can be split without changing their token ids.

    These are the texts' own ``offsets``, the start of whitespace after a visible character, a comma
    or period after a letter, and the end of a single line feed.
    """
    padded = np.zeros(len(data) + 4, np.uint8)
    padded[3:-1] = data
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # All non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
    after_visible = _in_range(prev1, 0x21, 0x7E) | (prev2 >= 0xC3) | (prev3 >= 0xE4)
    is_boundary = after_visible & ((current == 0x20) | _in_range(current, 0x09, 0x0D))
    is_line_feed = is_boundary & (current == 0x0A)
    is_line_feed[offsets] = False
    is_boundary[1:] |= (
        is_line_feed[:-1]
        & (_in_range(current, 0x21, 0x7E) | _in_range(current, 0xC3, 0xDF))[1:]
    )
    is_boundary |= _in_range(prev1 | 0x20, 0x61, 0x7A) & (
        (current == 0x2C) | (current == 0x2E)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _in_range(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return values - np.uint8(low) <= high - low


def blobs_to_id_lists(blobs: pa.Array) -> pa.ListArray:
    """Convert blobs of token ids to lists of integers."""
    data, offsets = flatten_bytes(blobs)
    return pa.ListArray.from_arrays(
        (offsets // ID_BYTES).astype(np.int32), data.view("<i4")
    )


class BatchTokenizer:
    """Encodes and decodes Arrow arrays. Use one instance per task."""

    def __init__(self, definition: str):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        # Add one entry past the end of the vocabulary as a sentinel for all unknown ids.
        ids = range(max(self._library.get_vocab().values()) + 2)
        self._tokens = pa.array(map(self._library.id_to_token, ids), pa.string())
        token_strings = self._tokens.fill_null("")
        self._opens_word = np.asarray(pc.starts_with(token_strings, _SPACE_MARK))
        self._closes_word = np.asarray(pc.ends_with(token_strings, _WORD_END_MARK))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a blob of token ids, without adding special tokens."""
        data, offsets = flatten_bytes(texts)
        boundaries = find_safe_boundaries(data, offsets)
        words = split_bytes(data, boundaries).dictionary_encode()
        ids = pa.array(self._encode_words(words.dictionary), pa.large_binary())
        return concat_ranges(
            ids.take(words.indices), np.searchsorted(boundaries, offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        if tokens.null_count:
            offsets = offsets - np.searchsorted(
                np.flatnonzero(tokens.is_null()), offsets
            )
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
        if self._library.decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            map(self._library.decoder.decode, token_lists.to_pylist()), pa.string()
        )

    def _encode_words(self, unique_words: pa.Array) -> list[bytes]:
        if self._known_bytes > _MEMORY_BYTES:
            self._known, self._known_bytes = {}, 0
        words = unique_words.to_numpy(zero_copy_only=False).tolist()
        uncached = [
            word.decode() for word in filterfalse(self._known.__contains__, words)
        ]
        for start in range(0, len(uncached), _WORDS_PER_CALL):
            alpha_words, other_words = [], []
            for word in uncached[start : start + _WORDS_PER_CALL]:
                (
                    alpha_words
                    if word[0] == " " and word[1:].isalpha()
                    else other_words
                ).append(word)
            ids = self._encode_together(alpha_words) + self._encode_each(other_words)
            self._known.update(zip(map(str.encode, alpha_words + other_words), ids))
            self._known_bytes += _ENTRY_BYTES * len(ids) + 2 * sum(map(len, ids))
        return list(map(self._known.__getitem__, words))

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode space-prefixed alphabetic words as one string, then split at the word markers.

        This takes half the time of encoding each word separately.
        """
        (blob,) = self._encode_each(["".join(words)])
        ids = np.frombuffer(blob, "<u4")
        is_word_end = np.append(
            self._closes_word[ids[:-1]] | self._opens_word[ids[1:]], True
        )
        end_offsets = (np.flatnonzero(is_word_end) + 1) * ID_BYTES
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        return [
            blob[start:stop] for start, stop in pairwise([0, *end_offsets.tolist()])
        ]
