"""Task-local routines for prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A *trigger* is a short string whose rolling hash is below a threshold. A *phrase* spans from one trigger through
the next. Phrase suffixes that include the closing trigger are prefix-free: none is a proper prefix of another.
Text suffixes can therefore be sorted by the remainder of their phrase (a suffix of the *dictionary*), with
ties broken by the subsequent phrases (a suffix of the *parse*).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

TRIGGER_BYTES = 16
NO_TRIGGER = -1

_BASE, _SCRAMBLE = 0x01000193, 0x9E3779B1
_MAX_PIECE_LENGTH = 4_096


def triggers(data: bytes, modulus: int) -> np.ndarray:
    """Return trigger start offsets, using a Karp-Rabin rolling hash to select about one in ``modulus`` positions."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint32) + 1
    width = 1
    while width < TRIGGER_BYTES:
        hashes = hashes[:-width] * np.uint32(pow(_BASE, width, 2**32)) + hashes[width:]
        width *= 2
    return np.flatnonzero(hashes * np.uint32(_SCRAMBLE) < 2**32 // modulus)


def parse(data: bytes, modulus: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigger offsets and the hash of the phrase starting at each trigger except the last."""
    offsets = triggers(data, modulus)
    bounds = zip(
        offsets[:-1].tolist(), (offsets[1:] + TRIGGER_BYTES).tolist(), strict=True
    )
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in bounds], np.uint64
    )
    return offsets.astype(np.int32), hashes.view(np.int64)


def pieces(
    data: bytes, window_size: int, modulus: int
) -> Iterator[tuple[int, int, bytes]]:
    """Group sliding windows of ``window_size`` bytes into pieces by the first trigger each window fully contains.

    Yields each piece's start offset, the trigger offset within the piece, and the bytes covering all its windows.
    Windows that contain no complete trigger, such as those inside a long phrase, get ``NO_TRIGGER``.
    """
    next_window = 0
    n_windows = len(data) - window_size + 1
    for trigger in [*triggers(data, modulus).tolist(), len(data)]:
        piece_start = min(
            max(next_window, trigger + TRIGGER_BYTES - window_size), n_windows
        )
        for start in range(next_window, piece_start, _MAX_PIECE_LENGTH):
            yield start, NO_TRIGGER, data[
                start : min(start + _MAX_PIECE_LENGTH, piece_start) + window_size - 1
            ]
        next_window = min(trigger + 1, n_windows)
        if piece_start < next_window:
            yield piece_start, trigger - piece_start, data[
                piece_start : next_window + window_size - 1
            ]


def suffix_ranks(symbols: np.ndarray, sizes: np.ndarray, depth: int) -> np.ndarray:
    """Compute the inverse suffix array of concatenated sequences of the given sizes, using prefix doubling.

    Suffixes do not cross sequence boundaries. Suffixes with the same first ``depth`` symbols share a rank.
    """
    ranks = symbols.astype(np.int64) + 1
    suffix_lengths = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(ranks))
    prefix_length = 1
    depth = min(depth, int(sizes.max()))
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        ranks = ranks * (ranks.max() + 1) + np.where(
            suffix_lengths > step, np.roll(ranks, -step), 0
        )
        if ranks.max() >= 2**31:
            ranks = np.unique(ranks, return_inverse=True)[1] + 1
        prefix_length += step
    return ranks


def parse_ranks(
    data: Sequence[bytes], trigger_offsets: Sequence[int], modulus: int
) -> np.ndarray:
    """Return the zero-based rank of the parse suffix at each piece's trigger. Pieces without a trigger rank lowest.

    Phrases from the trigger onwards are encoded as dictionary ranks, and the sequences are sorted by prefix
    doubling. This matches byte order because phrases are prefix-free, except for a truncated final phrase.
    """
    suffixes = [
        b"" if offset == NO_TRIGGER else piece[offset:]
        for piece, offset in zip(data, trigger_offsets, strict=True)
    ]
    joined = b"".join(suffixes)
    ends = np.cumsum([len(suffix) for suffix in suffixes])
    ranks = np.zeros(len(suffixes), np.int64)
    if joined:
        starts = triggers(joined, modulus)
        piece_ids = np.searchsorted(ends, starts, side="right")
        in_bounds = starts + TRIGGER_BYTES <= ends[piece_ids]
        starts, piece_ids = starts[in_bounds], piece_ids[in_bounds]
        stops = np.minimum(
            np.append(starts[1:] + TRIGGER_BYTES, len(joined)), ends[piece_ids]
        )
        _, symbols = _rank_strings(
            [
                joined[start:stop]
                for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
            ]
        )
        parsed_piece_ids, first_indices, phrase_counts = np.unique(
            piece_ids, return_index=True, return_counts=True
        )
        ranks[parsed_piece_ids] = suffix_ranks(symbols, phrase_counts, len(symbols))[
            first_indices
        ]
    return np.unique(ranks, return_inverse=True)[1]


def sort_windows(
    data: Sequence[bytes],
    trigger_offsets: Sequence[int],
    window_size: int,
    modulus: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the windows of the given pieces in suffix order.

    Returns each window's piece index, its offset within the piece, and whether it duplicates the previous window.
    """
    phrase_ends = [
        len(piece) if offset == NO_TRIGGER else offset + TRIGGER_BYTES
        for piece, offset in zip(data, trigger_offsets, strict=True)
    ]
    dictionary, phrase_ids = _rank_strings(
        [piece[:end] for piece, end in zip(data, phrase_ends, strict=True)]
    )
    piece_ranks = parse_ranks(data, trigger_offsets, modulus)
    # A window may end mid-phrase, so common prefixes of adjacent parse suffixes are measured in bytes.
    parse_suffixes = [
        data[i][phrase_ends[i] :]
        for i in np.unique(piece_ranks, return_index=True)[1].tolist()
    ]

    n_windows = np.array([len(piece) - window_size + 1 for piece in data])
    piece_ids = np.repeat(np.arange(len(data)), n_windows)
    offsets = np.arange(len(piece_ids)) - (np.cumsum(n_windows) - n_windows)[piece_ids]
    symbols = np.frombuffer(b"".join(dictionary), np.uint8)
    sizes = np.array([len(phrase) for phrase in dictionary])
    phrase_ranks = suffix_ranks(symbols, sizes, window_size)[
        (np.cumsum(sizes) - sizes)[phrase_ids][piece_ids] + offsets
    ]
    order = np.argsort(phrase_ranks * len(parse_suffixes) + piece_ranks[piece_ids])

    piece_ids = piece_ids[order]
    offsets = offsets[order]
    phrase_ranks = phrase_ranks[order]
    ties = np.flatnonzero(phrase_ranks[1:] == phrase_ranks[:-1]) + 1
    phrase_lcp = np.array(phrase_ends)[piece_ids[ties]] - offsets[ties]
    parse_lcp = _common_prefix_lengths(
        parse_suffixes, piece_ranks[piece_ids[ties - 1]], piece_ranks[piece_ids[ties]]
    )
    is_duplicate = np.zeros(len(piece_ids), bool)
    is_duplicate[ties] = phrase_lcp + parse_lcp >= window_size
    return piece_ids, offsets, is_duplicate


def _rank_strings(strings: Sequence[bytes]) -> tuple[list[bytes], np.ndarray]:
    distinct = sorted(set(strings))
    rank_by_string = {string: rank for rank, string in enumerate(distinct)}
    return distinct, np.array([rank_by_string[string] for string in strings])


def _common_prefix_lengths(
    strings: Sequence[bytes], lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of indices into the sorted ``strings``.

    Each result is a range minimum query over the LCPs of adjacent strings, answered with a sparse table.
    """
    sizes = np.array([len(string) for string in strings])
    width = int(sizes.max()) + 1
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatches = (padded[1:] != padded[:-1]) | (np.arange(width) >= sizes[:-1, None])
    range_min = mismatches.argmax(axis=1)
    range_size = 1
    lcp, distance = sizes[lower], upper - lower
    while range_size <= distance.max(initial=0):
        mask = (distance >= range_size) & (distance < 2 * range_size)
        lcp[mask] = np.minimum(
            range_min[lower[mask]], range_min[upper[mask] - range_size]
        )
        range_min = np.minimum(range_min[:-range_size], range_min[range_size:])
        range_size = 2 * range_size
    return lcp
