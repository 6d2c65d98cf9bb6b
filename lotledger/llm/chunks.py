"""Content-defined chunking of text batches, and token id repair at chunk boundaries."""

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from lotledger.llm.batches import split_bytes, flatten_bytes, concat_ranges
from lotledger.llm.tokenizer import ID_BYTES, BatchTokenizer, find_safe_boundaries

_GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


def find_chunk_bounds(
    data: np.ndarray, bounds: np.ndarray, mean_bytes: int
) -> np.ndarray:
    """Return offsets, including ``bounds``, that split UTF-8 texts about every ``mean_bytes``.

    A chunk starts at a character where the gear hash of the last 16 bytes is within a threshold,
    unless another candidate closely precedes it. A passage therefore splits the same way regardless
    of its position (Xia et al., "FastCDC", USENIX ATC 2016).
    """
    rolling_hash = _GEAR_TABLE.take(data)
    for span in (1, 2, 4, 8):
        rolling_hash[span:] += rolling_hash[:-span] << np.uint32(2 * span)
    candidates = np.flatnonzero(rolling_hash <= np.uint32((2**32 - 1) // mean_bytes))
    cut_points = candidates[np.diff(candidates, prepend=-mean_bytes) > mean_bytes // 8]
    # Near the start of a text, the hash window still includes bytes from the previous text.
    offset_in_text = (
        cut_points - bounds[np.searchsorted(bounds, cut_points, "right") - 1]
    )
    return np.union1d(
        cut_points[(offset_in_text >= 16) & (data[cut_points] & 0xC0 != 0x80)], bounds
    )


def repair_chunk_boundaries(
    tokenizer: BatchTokenizer,
    data: np.ndarray,
    bounds: np.ndarray,
    chunk_bounds: np.ndarray,
    chunk_ids: pa.Array,
) -> pa.Array:
    """Reconstruct each text's exact token ids from the ids of the chunks between ``chunk_bounds``.

    Chunk boundaries can fall anywhere, so nearby ids may be wrong. A window around each boundary is
    re-encoded and doubled until its first and last ids match the ones it replaces. Overlapping
    windows are merged. Windows end at safe tokenizer boundaries, which rules out accidental matches.
    """
    ids, id_offsets = flatten_bytes(chunk_ids)
    text_starts = id_offsets[np.searchsorted(chunk_bounds, bounds)]
    cut_points = np.setdiff1d(chunk_bounds, bounds)
    if not len(cut_points):
        return split_bytes(ids, text_starts)

    def encode_ranges(
        starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        with_gaps = split_bytes(data, np.column_stack([starts, stops]).ravel())
        return flatten_bytes(
            tokenizer.encode(with_gaps.take(np.arange(0, len(with_gaps), 2)))
        )

    safe_bounds = find_safe_boundaries(data, bounds)
    next_safe_idx = np.searchsorted(safe_bounds, cut_points)
    text_idx = np.searchsorted(bounds, cut_points) - 1
    cut_id_offsets = id_offsets[np.searchsorted(chunk_bounds, cut_points)]
    radius = np.ones(len(cut_points), np.int64)
    while True:
        low = np.maximum(
            safe_bounds.take(next_safe_idx - radius, mode="clip"), bounds[text_idx]
        )
        high = np.minimum(
            safe_bounds.take(next_safe_idx + radius, mode="clip"), bounds[text_idx + 1]
        )
        low = np.minimum.accumulate(low[::-1])[::-1]
        high = np.maximum.accumulate(high)
        first = np.flatnonzero(np.append(True, low[1:] >= high[:-1]))
        last = np.append(first[1:], len(cut_points)) - 1
        low, high = low[first], high[last]

        new_ids, new_bounds = encode_ranges(low, high)
        old_start = cut_id_offsets[first] - np.diff(
            encode_ranges(low, cut_points[first])[1]
        )
        old_stop = cut_id_offsets[last] + np.diff(
            encode_ranges(cut_points[last], high)[1]
        )
        old_first, old_last = _first_and_last_ids(ids, old_start, old_stop)
        new_first, new_last = _first_and_last_ids(
            new_ids, new_bounds[:-1], new_bounds[1:]
        )
        converged = (old_first == new_first) | (low == bounds[text_idx[first]])
        converged &= (old_last == new_last) | (high == bounds[text_idx[first] + 1])
        if converged.all():
            return _splice(
                ids,
                text_starts,
                text_idx[first],
                old_start,
                old_stop,
                new_ids,
                new_bounds,
            )
        radius[np.repeat(~converged, last - first + 1)] *= 2


def _first_and_last_ids(
    ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the first and last token id of each byte range, or -1 for an empty range."""
    endpoint_ids = np.full((2, len(starts)), -1, np.int64)
    non_empty = stops > starts
    indices = np.stack([starts[non_empty], stops[non_empty] - ID_BYTES]) // ID_BYTES
    endpoint_ids[:, non_empty] = ids.view("<u4")[indices]
    return endpoint_ids


def _splice(
    ids: np.ndarray,
    text_starts: np.ndarray,
    text_idx: np.ndarray,
    old_start: np.ndarray,
    old_stop: np.ndarray,
    new_ids: np.ndarray,
    new_bounds: np.ndarray,
) -> pa.Array:
    """Return each text's token ids with every window's old range replaced by its re-encoded ids."""
    # A text with w windows is split into 2w + 1 parts, and every second part is replaced.
    parts = split_bytes(
        ids, np.sort(np.concatenate([text_starts, old_start, old_stop]))
    )
    window_idx = np.arange(len(text_idx))
    all_text_idx = np.arange(len(text_starts))
    order = np.arange(len(parts))
    order[text_idx + 2 * window_idx + 1] = len(parts) + window_idx
    repaired = pa.concat_arrays([parts, split_bytes(new_ids, new_bounds)]).take(order)
    return concat_ranges(
        repaired, all_text_idx + 2 * np.searchsorted(text_idx, all_text_idx)
    )
