import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from afterdeal.llm.encoding import BpeCodec
from afterdeal.llm.lexicon import Lexicon
from afterdeal.llm.reports import BYTE_TOKENIZER, WORD_TOKENIZER
from afterdeal.llm.vocabulary import tokenizer_path
from afterdeal.llm.word_bpe import STABLE_CHARACTERS, WordBpe
from tests.llm.corpora import (
    create_partitioned_df,
    edge_case_texts,
    edge_case_documents,
    to_string_array,
)
from tests.support import collect_sorted_rows

TOKENIZER_PATH = tokenizer_path(WORD_TOKENIZER)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
BPE = WordBpe(TOKENIZER_PATH)


def assert_matches_reference(texts: list[str]) -> None:
    expected = [
        encoded.ids for encoded in LIBRARY.encode_batch(texts, add_special_tokens=False)
    ]
    words = BPE.words(to_string_array(texts))
    ids = words.codes.expand(BPE.merge(words.distinct))
    assert ids.to_lists().to_pylist() == expected
    assert BPE.decode(ids).to_pylist() == LIBRARY.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(deadline=None)
@given(edge_case_texts)
def test_merging_and_decoding_match_reference_tokenizer(texts):
    assert_matches_reference(texts)


def test_all_fast_path_characters_match_reference_tokenizer():
    stable_chars = re.findall(
        f"[{STABLE_CHARACTERS}]", "".join(map(chr, range(0x10000)))
    )
    assert_matches_reference([f"{c} A{c}1{c}!{c}{c}" for c in stable_chars])


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(tokenizer_path(BYTE_TOKENIZER))


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 2), max_size=3).map(tuple)
    ),
    st.lists(st.text("abé", max_size=6)),
)
def test_lexicon_accepts_exactly_the_compiled_words(entries, extra_words):
    lexicon = Lexicon.compile({word.encode(): ids for word, ids in entries.items()})
    words = [*entries, *extra_words]
    is_known, ids = lexicon.look_up(to_string_array(words))
    actual = [tuple(ids[i]) if is_known[i] else None for i in range(len(words))]
    assert actual == [entries.get(word) for word in words]


def test_lexicon_shares_suffix_states_and_is_memory_mapped(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"jump": 3}
    suffixes = {b"ed": 8, b"ing": 9}
    entries = {
        stem + suffix: (i, j)
        for stem, i in stems.items()
        for suffix, j in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(Lexicon.compile(entries).to_bytes())
    lexicon = Lexicon.open(str(tmp_path / "lexicon"))
    # States: start, three each for "alk" and "ump", end of stem, "e", "i", "in", and two final.
    assert lexicon.n_states == 1 + 3 + 3 + 1 + 3 + 2
    assert not lexicon.target.flags.owndata and not lexicon.target.flags.writeable
    assert lexicon.look_up(to_string_array(["talking"]))[1][0].tolist() == [2, 9]


def test_encodes_and_decodes_edge_case_rows_regardless_of_lexicon_coverage(spark):
    docs_df = create_partitioned_df(spark, edge_case_documents()).withColumns(
        {"ids": F.lit(1), "N_TOKENS": F.lit("x")}
    )
    codec = BpeCodec.compile(docs_df, TOKENIZER_PATH, lexicon_words=50)

    def build_expected_row(doc_id, text):
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        decoded = LIBRARY.decode(ids, skip_special_tokens=False)
        return doc_id, text, np.array(ids, "<u4").tobytes(), len(ids), decoded

    expected = Counter(
        build_expected_row(*document) for document in edge_case_documents()
    )
    assert Counter(collect_sorted_rows(codec.round_trip(docs_df))) == expected
    assert Counter(collect_sorted_rows(codec.decode(codec.encode(docs_df)))) == expected
    lexicon = Lexicon.open(SparkFiles.get(codec.lexicon_name))
    assert lexicon.look_up(to_string_array(["2", "seven"]))[0].tolist() == [True, False]


def test_handles_empty_input_and_null_or_unknown_token_ids(spark):
    codec = BpeCodec.compile(create_partitioned_df(spark, []), TOKENIZER_PATH)
    assert codec.round_trip(create_partitioned_df(spark, [])).isEmpty()
    assert (
        codec.encode(create_partitioned_df(spark, [(1, "Hello")])).first().n_tokens == 1
    )
    encoded_df = create_partitioned_df(
        spark, [(None,), (np.array([10**6, 0], "<u4").tobytes(),)], "ids binary"
    )
    assert collect_sorted_rows(codec.decode(encoded_df).select("decoded")) == [
        ("",),
        ("!",),
    ]
