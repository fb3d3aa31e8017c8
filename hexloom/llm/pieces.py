r"""Pre-tokenization: split UTF-8 text into the pieces that byte-level BPE encodes independently.

The pieces are the matches of the standard GPT-2 pattern, computed for a whole batch at once from character classes::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SURROGATES = range(0xD800, 0xE000)

# Only the first four Unicode planes contain letters, numbers or whitespace.
_CLASSIFIED_CODE_POINTS = 0x40000


@cache
def character_classes() -> np.ndarray:
    """Return the class of each code point, using the ``tokenizers`` library's Unicode version rather than Python's."""
    all_chars = "".join(
        "?" if code_point in _SURROGATES else chr(code_point)
        for code_point in range(_CLASSIFIED_CODE_POINTS)
    )
    classes = np.full(_CLASSIFIED_CODE_POINTS, _OTHER, dtype=np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for _, (start, stop) in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(all_chars):
            classes[start:stop] = char_class
    return classes


def _classify_bytes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    byte_classes = classes.take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    characters = data[non_ascii].tobytes().decode(errors="surrogateescape")
    code_points = np.frombuffer(
        characters.encode("utf-32-le", errors="surrogatepass"), dtype="<u4"
    )
    is_invalid_byte = (code_points >= _SURROGATES.start) & (
        code_points < _SURROGATES.stop
    )
    widths = np.select(
        [is_invalid_byte, code_points < 0x800, code_points < 0x10000], [1, 2, 3], 4
    )
    byte_classes[non_ascii] = np.repeat(classes.take(code_points, mode="clip"), widths)
    return byte_classes


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> list[tuple[int, int]]:
    content = data.tobytes()
    present_tokens = sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    return [
        match.span()
        for start, stop in pairwise(offsets)
        for match in pattern.finditer(content, start, stop)
    ]


def find_piece_offsets(
    data: np.ndarray,
    offsets: np.ndarray,
    classes: np.ndarray,
    special_tokens: Collection[bytes],
) -> np.ndarray:
    """Return the piece offsets in concatenated texts. A special token is its own piece and acts as a text boundary."""
    byte_classes = _classify_bytes(data, classes)
    special_spans = _find_special_token_spans(data, offsets, special_tokens)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[offsets] = is_boundary[np.array(special_spans, dtype=np.int64)] = True
    class_changes = byte_classes[1:] != byte_classes[:-1]
    is_start = is_boundary.copy()
    is_start[1:-1] |= class_changes

    # The last whitespace character before non-whitespace starts a piece; a plain space attaches to the next piece.
    last_spaces = np.flatnonzero(
        class_changes & (byte_classes[:-1] == _SPACE) & ~is_boundary[1:-1]
    )
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := (data[last_spaces] & 0xC0) == 0x80).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(contraction)):
            matches = matches[~is_boundary[matches + i]]
            matches = matches[data[matches + i] == contraction[i]]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True

    for start, stop in special_spans:
        is_start[start + 1 : stop] = False
    return np.flatnonzero(is_start)
