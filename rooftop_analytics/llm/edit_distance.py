"""Approximate search with Myers' bit-parallel edit distance (Journal of the ACM 46(3), 1999)."""

from collections.abc import Hashable, Sequence


def find_closest_span(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``text`` closest to a non-empty pattern.

    Ties are broken by earliest end, then by shortest length.
    """
    distance, end = _find_closest_end(pattern, text)
    _, length = _find_closest_end(
        pattern[::-1], text[max(0, end - len(pattern) - distance) : end][::-1]
    )
    return distance, end - length, end


def _find_closest_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance and the earliest end position that achieves it.

    Each column of the distance matrix is encoded as two bit vectors marking its +1 and -1 vertical deltas.
    Python integers have arbitrary precision, so a pattern of any length fits in one block.
    """
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1

    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
        if distance < best[0]:
            best = distance, end
    return best
