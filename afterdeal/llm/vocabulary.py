"""Load the vocabulary and merges from a ``tokenizers`` byte-level BPE file."""

import json
import os
from dataclasses import dataclass

import numpy as np
from tokenizers import Tokenizer

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_FORMAT = "<u4"


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``filename`` in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def byte_symbols() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes unchanged, others from U+0100 onwards."""
    placeholders = iter(range(256, 512))
    return [
        chr(b if b > 32 and chr(b).isprintable() else next(placeholders))
        for b in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``merges`` holds (left, right, merged) token ids in priority order."""

    tokenizer: Tokenizer
    settings: dict
    ids: dict[str, int]
    special_ids: dict[str, int]
    merges: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file. Raise ValueError for options plain BPE merging can't reproduce."""
        tokenizer = Tokenizer.from_file(path)
        settings = json.loads(tokenizer.to_str())
        model = settings["model"]
        added = settings["added_tokens"]
        options = [
            model.get(o)
            for o in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            t[o]
            for t in added
            for o in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if model["type"] != "BPE" or any(options):
            raise ValueError(f"{path} is not a plain BPE tokenizer.")
        ids = model["vocab"]
        merges = [
            (ids[left], ids[right], ids[left + right])
            for left, right in model["merges"]
        ]
        special_ids = {token["content"]: token["id"] for token in added}
        return cls(
            tokenizer, settings, ids, special_ids, np.array(merges, int).reshape(-1, 3)
        )
