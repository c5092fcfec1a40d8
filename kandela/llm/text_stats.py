"""Numbers that describe a text's form, computed in one pass over its bytes.

None of them depends on which language or source a text comes from; they measure how
much of it is letters, symbols or repetition.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

NAMES = (
    "log_bytes", "log_words", "log_lines", "upper_share", "digit_share", "space_share", "high_byte_share",
    "comma_share", "stop_share", "exclamation_share", "bar_share", "symbol_share", "bracket_share", "quote_share",
    "mean_word", "word_spread", "long_word_share", "distinct_word_share", "top_word_share", "distinct_triple_share",
    "repeated_line_share", "words_per_line", "short_line_share", "marked_word_share", "capital_word_share",
    "compact_words", "bytes_per_line",
)

_GROUPS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c", bytes(range(128, 256)),
    b",;:", b".?", b"!", b"|", b"#*$%&<>~^_=+@/\\", b"()[]{}", b"\"'`",
)
_MEMBER = np.zeros((256, len(_GROUPS)))
for _column, _members in enumerate(_GROUPS):
    _MEMBER[list(_members), _column] = 1.0
_MARKS = tuple(b"!|#*$%&<>~^_=+@/\\")


def describe(text: bytes | None) -> list[float]:
    """The values of ``NAMES`` for one UTF-8 text; a null or empty text gives all zeros."""
    if not text:
        return [0.0] * len(NAMES)
    size = len(text)
    shares = (np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _MEMBER / size).tolist()
    words = text.split()
    n = len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    if not n:
        return [np.log1p(size), 0.0, 0.0, *shares] + [0.0] * (len(NAMES) - 3 - len(shares))
    lengths = np.fromiter(map(len, words), np.int64, n)
    counts = Counter(words)
    triples = max(n - 2, 1)
    return [
        np.log1p(size), np.log1p(n), np.log1p(len(lines)), *shares,
        lengths.mean(), lengths.std(), (lengths > 12).mean(), len(counts) / n, max(counts.values()) / n,
        len(set(zip(words, words[1:], words[2:]))) / triples if n > 2 else 1.0,
        1.0 - len(set(lines)) / len(lines), n / len(lines), sum(len(line) < 20 for line in lines) / len(lines),
        sum(word[-1] in _MARKS for word in words) / n, sum(65 <= word[0] <= 90 for word in words) / n,
        len(counts) / n**0.5, size / len(lines),
    ]
