"""A batched, lowercasing BPE tokenizer with end-of-word suffixes."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from afterdeal.llm.merges import Merges
from afterdeal.llm.ragged import Ragged, concat_ranges
from afterdeal.llm.vocabulary import Vocabulary, byte_symbols
from afterdeal.llm.words import Words

# The normalization and pre-tokenization config that a supported tokenizer must declare.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin, Cyrillic, punctuation, kana, Han and Hangul characters that are unchanged by NFC and have
# the same category and lowercase form in every Unicode version. Arrow can pre-tokenize these; any
# other character falls back to the tokenizer's own Unicode tables to guarantee identical output.
STABLE_CHARACTERS = (
    "!-~\u00a1-\u012f\u0131-\u024f\u0400-\u0482\u2010-\u2027\u3001-\u3011"
    "\u3041-\u3096\u30a1-\u30fc\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff5e"
)


class WordBpe:
    """A BPE tokenizer whose ids and decoded text match the ``tokenizers`` library for ``path``."""

    def __init__(self, path: str):
        vocabulary = Vocabulary.read(path)
        settings = vocabulary.settings
        ids = vocabulary.ids
        if (
            (settings["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or (settings["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
            or settings["decoder"]
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word ends."
            )
        word_suffix = settings["model"]["end_of_word_suffix"] or ""
        self._normalizer = vocabulary.tokenizer.normalizer
        self._splitter = vocabulary.tokenizer.pre_tokenizer[0]
        self._special_ids = vocabulary.special_ids
        specials = [
            re.escape(s) for s in sorted(self._special_ids, key=len, reverse=True)
        ]
        self._specials = re.compile(f"({'|'.join(specials) or '(?!)'})")
        self._unusual = "|".join([f"[^{STABLE_CHARACTERS}]", *specials])
        self._inner_ids = np.array([ids[s] for s in byte_symbols()], np.int32)
        self._final_ids = np.array(
            [ids[s + word_suffix] for s in byte_symbols()], np.int32
        )
        self._merges = Merges(vocabulary.merges)
        tokens = {
            token_id: token for token, token_id in {**ids, **self._special_ids}.items()
        }
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.string())

    def words(self, texts: pa.Array) -> Words:
        """Normalize and pre-tokenize texts into words. Each special token is a single word."""
        return Words.split(texts).rewrite(self._space_out)

    def merge(self, words: pa.Array) -> Ragged:
        """Apply the BPE merges and return the token ids of each word."""
        word_bytes = Ragged.of_binary(words)
        symbols = self._inner_ids[word_bytes.values]
        last = word_bytes.offsets[1:] - 1
        symbols[last] = self._final_ids[word_bytes.values[last]]
        keep = np.ones(len(symbols), bool)
        for token, token_id in self._special_ids.items():
            hits = np.flatnonzero(pc.equal(words, token).to_numpy(zero_copy_only=False))
            symbols[word_bytes.starts[hits]] = token_id
            keep[
                concat_ranges(word_bytes.starts[hits] + 1, word_bytes.sizes[hits] - 1)
            ] = False
        return self._merges.apply(Ragged(symbols, word_bytes.offsets).where(keep))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row to space-separated tokens, skipping out-of-vocabulary ids."""
        valid_ids = ids.where(ids.values < len(self._tokens)).to_lists()
        tokens = pa.ListArray.from_arrays(
            valid_ids.offsets, self._tokens.take(valid_ids.values)
        )
        return pc.binary_join(tokens, " ")

    def _space_out(self, chunks: pa.Array) -> pa.Array:
        normalized = pc.utf8_lower(chunks)
        non_alpha = pc.invert(pc.utf8_is_alpha(chunks))
        delimited = pc.replace_substring_regex(
            normalized.filter(non_alpha), _WORD_PATTERN, r"\0 "
        )
        normalized = pc.replace_with_mask(normalized, non_alpha, delimited)
        needs_fallback = pc.match_substring_regex(chunks, self._unusual)
        fallback = [
            self._space_out_exactly(c)
            for c in chunks.filter(needs_fallback).to_pylist()
        ]
        return pc.replace_with_mask(
            normalized, needs_fallback, pa.array(fallback, chunks.type)
        )

    def _space_out_exactly(self, chunk: str) -> str:
        words = []
        for part in self._specials.split(chunk):
            if part in self._special_ids:
                words.append(part)
            else:
                pre_tokens = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                words += [word for word, _ in pre_tokens]
        return " ".join(words)
