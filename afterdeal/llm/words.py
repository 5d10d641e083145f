"""Dictionary-encoded words, so expensive operations run once per distinct word in a batch."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from afterdeal.llm.ragged import Ragged, sizes_to_offsets


@dataclass(frozen=True)
class Words:
    """The words of each text, encoded as indices into ``distinct``."""

    codes: Ragged
    distinct: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        words = pc.dictionary_encode(parts.values.filter(is_word))
        offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
        return cls(Ragged(words.indices.to_numpy(), offsets), words.dictionary)

    def rewrite(self, transform: Callable[[pa.Array], pa.Array]) -> "Words":
        """Apply ``transform`` to each word and split the result into zero or more words."""
        transformed = Words.split(transform(self.distinct))
        return Words(self.codes.expand(transformed.codes), transformed.distinct)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a bijective hash of 64-bit integers, using the SplitMix64 constants."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31
