"""Language-agnostic surface statistics of text that do not require a word list."""

import string

import numpy as np

from staymatch.llm.kernels.text import Ragged, hash_lines, shingle_sets, hash_words

# Byte categories whose shares are measured. Lowercase letters and non-ASCII bytes make up the rest.
_BYTE_KINDS = {
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "white_space": string.whitespace,
    "full_stop": ".",
    "comma": ",;:",
    "exclamation": "!?",
    "symbol": "#$%&*+<=>@[\\]^_`{|}~",
}
STATISTICS = (
    *(f"{kind}_share" for kind in _BYTE_KINDS),
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "log_words",
    "log_word_bytes",
    "log_line_words",
)


def text_statistics(texts: Ragged) -> np.ndarray:
    """Compute one row of ``STATISTICS`` over each full text. Empty texts produce all zeros.

    Shares are square-root transformed to spread out the small values that separate high- and low-quality texts.
    """
    byte_to_kind = {
        ord(char): kind
        for kind, chars in enumerate(_BYTE_KINDS.values(), 1)
        for char in chars
    }
    table = bytes(byte_to_kind.get(byte, 0) for byte in range(256))
    kinds = np.frombuffer(texts.values.tobytes().translate(table), np.uint8)
    categorized = Ragged(kinds, texts.offsets).where(kinds > 0)
    num_texts = len(texts.sizes)
    num_kinds = len(_BYTE_KINDS) + 1
    flat_indices = (
        np.repeat(np.arange(num_texts) * num_kinds, categorized.sizes)
        + categorized.values
    )
    kind_counts = np.bincount(flat_indices, minlength=num_texts * num_kinds).reshape(
        num_texts, num_kinds
    )[:, 1:]

    hashes, starts, ends = hash_words(texts)
    num_words = hashes.sizes
    word_bytes = ends - starts
    line_hashes = hash_lines(texts).hashes

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return Ragged(values, hashes.offsets).sums() / np.maximum(num_words, 1)

    def duplicate_share(count: np.ndarray, distinct: Ragged) -> np.ndarray:
        return np.maximum(count - distinct.sizes, 0) / np.maximum(count, 1)

    shares = [
        *(kind_counts.T / np.maximum(texts.sizes, 1)),
        mean_per_word(word_bytes <= 3),
        mean_per_word(word_bytes > 12),
        mean_per_word(~hashes.differs_from_previous()),
        duplicate_share(num_words, hashes.distinct()),
        duplicate_share(num_words - 2, shingle_sets(hashes, 3)),
        duplicate_share(line_hashes.sizes, line_hashes.distinct()),
    ]
    sizes = [
        num_words,
        mean_per_word(word_bytes),
        num_words / np.maximum(line_hashes.sizes, 1),
    ]
    return np.column_stack([*np.sqrt(shares), *np.log1p(sizes)]).astype(np.float32)
