"""A suffix array over word ids, with vectorised binary search for many patterns at once.

Id 0 is a sentinel that terminates every sequence. It never matches, not even another sentinel.
"""

import numpy as np

from fleetlake.llm.batches import change_mask, concat_ranges


def build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Return the start positions of all non-sentinel suffixes, in lexicographic suffix order.

    The first sort compares as many words as can be packed into one integer. Prefix doubling then
    refines only the runs of suffixes that are still tied and have not reached a sentinel.
    """
    bits_per_word = max(1, int(words.max()).bit_length())
    prefix_len = 63 // bits_per_word
    is_sentinel = words == 0
    suffix_lengths = np.flatnonzero(is_sentinel)[
        np.cumsum(is_sentinel) - is_sentinel
    ] - np.arange(len(words))
    keys = words.astype(np.int64)
    for offset in range(1, prefix_len):
        keys <<= bits_per_word
        keys[:-offset] |= words[offset:] * (suffix_lengths[:-offset] > offset)

    suffixes = np.flatnonzero(words)
    tied = np.arange(len(suffixes))
    keys = keys[suffixes]
    ranks = np.zeros(len(words), np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = starts = suffixes[tied][order]
        is_run_start = change_mask(keys[order])
        ranks[starts] = np.maximum.accumulate(tied * is_run_start) + 1
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        tied = tied[~is_unique & (suffix_lengths[starts] >= prefix_len)]
        keys = ranks[suffixes[tied]] << 32 | ranks[suffixes[tied] + prefix_len]
        prefix_len *= 2
    return suffixes


def find_matches(
    words: np.ndarray,
    suffixes: np.ndarray,
    patterns: np.ndarray,
    min_lengths: np.ndarray,
) -> np.ndarray:
    """Return maximal matches as rows of (start in ``words``, start in ``patterns``, length).

    Every suffix of ``patterns`` is searched for, unless its entry in ``min_lengths`` is 0. Its
    suffix array range narrows one word at a time, and a match ends when its occurrence drops out
    of the range. Only matches that reach the minimum length and cannot be extended in either
    direction are returned.
    """
    query_starts = np.flatnonzero(min_lengths)
    first_words = words[suffixes]
    low = np.searchsorted(first_words, patterns[query_starts], "left")
    high = np.searchsorted(first_words, patterns[query_starts], "right")
    matches, length = [np.empty((0, 3), np.int64)], 1
    while (is_active := low < high).any():
        query_starts = query_starts[is_active]
        low = low[is_active]
        high = high[is_active]
        targets = patterns[query_starts + length]
        next_words = words[length:]
        new_low = _lower_bound(next_words, suffixes, low, high, targets)
        new_high = _lower_bound(
            next_words, suffixes, new_low, high, targets + (targets > 0)
        )
        meets_min_length = min_lengths[query_starts] <= length
        for begin, end in ((low, new_low), (new_high, high)):
            counts = (end - begin) * meets_min_length
            word_pos = suffixes[concat_ranges(begin, counts)]
            pattern_pos = np.repeat(query_starts, counts)
            is_left_maximal = (words[word_pos - 1] != patterns[pattern_pos - 1]) | (
                words[word_pos - 1] == 0
            )
            matches.append(
                np.column_stack(
                    [word_pos, pattern_pos, np.full(len(word_pos), length)]
                )[is_left_maximal]
            )
        low, high, length = new_low, new_high, length + 1
    return np.concatenate(matches)


def _lower_bound(
    words: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary search each range for the first suffix whose word id is at least the target."""
    low, high = low.copy(), high.copy()
    pending = np.flatnonzero(low < high)
    while len(pending):
        mid = (low[pending] + high[pending]) >> 1
        is_below = words[suffixes[mid]] < targets[pending]
        low[pending[is_below]] = mid[is_below] + 1
        high[pending[~is_below]] = mid[~is_below]
        pending = pending[low[pending] < high[pending]]
    return low
