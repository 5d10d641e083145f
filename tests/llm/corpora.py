"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from hypothesis import strategies as st

from afterdeal.workspace import create_small_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"

# Edge cases for normalization, pre-tokenization and BPE merging.
FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85'<=-!01aeß½中",
    *"s ll re 'S aa the ing 23 ... <|endoftext|> <|startoftext|> <|end <|ENDOFTEXT|>".split(),
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{ZERO WIDTH SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
    "\N{GREEK CAPITAL LETTER SIGMA}",
    "\N{TOOTH}",
]

edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    ),
    min_size=1,
    max_size=8,
)


def random_words(
    rng: random.Random, n: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n)]


def edge_case_documents() -> list[tuple]:
    """Return documents with nulls, duplicate rows and IDs, and empty, unspaced and very long texts."""
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(60)]
    texts += [None, "", " ", "a" * 20_001, "=" * 3000, " " * 2000 + "x", "ab" * 3000]
    texts.append(" ".join(random_words(rng, 30_000)))
    return [
        *enumerate(texts),
        (None, "It's no one's"),
        (7, "seven"),
        (-1, "twice"),
        (-1, "twice"),
    ]


def create_partitioned_df(spark, rows, schema: str = DOCS_SCHEMA):
    """Create a DataFrame with the rows spread across several partitions."""
    return create_small_dataframe(spark, list(rows), schema).repartition(3)


def to_string_array(texts) -> pa.Array:
    return pa.array(texts, pa.string())
