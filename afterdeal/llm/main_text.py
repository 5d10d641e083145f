"""Main text extraction from web pages using tag-path ratios.

An article's paragraphs share a tag path from the root, and tend to be long and rich in
punctuation (Wu et al., "Web News Extraction via Path Ratios", 2013). Text length and punctuation
are aggregated per path and combined into one score. Scores are smoothed over the path tree, so that
nearby paragraphs boost headings and lists, and paths scoring close to the maximum are kept.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdeal.llm.frames import with_computed_columns, sanitize_text
from afterdeal.llm.html_blocks import Page, TagPath, parse_page

# Tags, and keywords in role, id and class attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION_PATTERN = regex.compile(r"\p{Terminal_Punctuation}")

# Score multipliers: per tree level of propagation, and for paths outside <main> or <article>.
_DECAY_PER_LEVEL = 0.6
_OUTSIDE_ARTICLE_PRIOR = 0.02


def extract_main_text(
    pages: DataFrame, html_col: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Add ``text``, the article's blocks joined by spaces, and its length ``n_chars``.

    A path is kept if it scores at least ``threshold`` times the page's top score, so tied paths are
    kept or dropped together. Null or empty HTML, or a page without an article, gives an empty string.
    Rows are processed independently and in full. Existing columns with the same names are overwritten.
    """

    def extract_batch(markups: pa.Array) -> tuple:
        return (
            pa.array(
                [extract_page_text(m, threshold) for m in markups.to_pylist()],
                pa.string(),
            ),
        )

    extracted_df = with_computed_columns(
        pages, sanitize_text(html_col), extract_batch, "text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_page_text(markup: str, threshold: float = 0.5) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(markup.removeprefix("\N{BYTE ORDER MARK}"))
    path_stats = _compute_path_stats(page)
    priors = _compute_priors(page, path_stats)
    raw_scores = {
        path: priors[path] * stats.fused() for path, stats in path_stats.items()
    }
    scores = _smooth_scores(page, raw_scores, priors)
    min_score = threshold * max(raw_scores.values(), default=0)
    content_paths = {
        path
        for path, stats in path_stats.items()
        if (raw_scores[path] if stats.is_link_list(path) else scores[path])
        >= min_score
        > 0
    }
    return " ".join(block.text for block in page.blocks if block.path in content_paths)


@dataclass
class _PathStats:
    nodes: int = 0
    length: int = 0
    linked: int = 0
    punctuation: int = 0

    def fused(self) -> float:
        """Return the geometric mean of non-link length and punctuation, both total and per node."""
        length = self.length - self.linked
        n_punctuation = self.punctuation + 1
        return (
            length
            * (length / self.nodes)
            * n_punctuation
            * (n_punctuation / self.nodes)
        ) ** 0.25

    def is_link_list(self, path: TagPath) -> bool:
        return self.linked > 0.7 * self.length and not re.fullmatch("h[1-6]", path.tag)


def _compute_path_stats(page: Page) -> dict[TagPath, _PathStats]:
    path_stats = defaultdict(_PathStats)
    for block in page.blocks:
        stats = path_stats[block.path]
        stats.nodes += 1
        stats.length += len(block.text)
        stats.linked += block.linked
        stats.punctuation += len(_PUNCTUATION_PATTERN.findall(block.text))
    return dict(path_stats)


def _compute_priors(
    page: Page, path_stats: dict[TagPath, _PathStats]
) -> dict[TagPath, float]:
    """Compute path priors from the markup: 0 for boilerplate, low outside a tagged article, else 1."""
    root = page.paths[0]
    lengths = _sum_subtrees(
        page, {path: stats.length for path, stats in path_stats.items()}
    )
    title_counts = _sum_subtrees(
        page, {path: path.tag in ("h1", "main") for path in page.paths}
    )
    in_boilerplate = {root: False}
    content_tags = {root: frozenset()}
    for path in page.paths[1:]:
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(path.names)}
        boilerplate_hints = (words & _BOILERPLATE_WORDS) | (
            {path.tag} & _BOILERPLATE_TAGS
        )
        is_page_wrapper = (
            path.tag not in ("header", "nav") and 2 * lengths[path] > lengths[root]
        )
        is_article_header = (
            boilerplate_hints == {"header"} and content_tags[path.parent]
        )
        is_boilerplate = boilerplate_hints and not (
            title_counts[path] and (is_page_wrapper or is_article_header)
        )
        in_boilerplate[path] = in_boilerplate[path.parent] or bool(is_boilerplate)
        content_tags[path] = content_tags[path.parent] | (
            {path.tag} & {"main", "article"}
        )
    max_tags = max(
        (len(content_tags[path]) for path in path_stats if not in_boilerplate[path]),
        default=0,
    )
    return {
        path: (
            0
            if in_boilerplate[path]
            else 1 if len(content_tags[path]) >= max_tags else _OUTSIDE_ARTICLE_PRIOR
        )
        for path in page.paths
    }


def _sum_subtrees(page: Page, values: dict[TagPath, int]) -> dict[TagPath, int]:
    sums = defaultdict(int, values)
    for path in reversed(page.paths[1:]):
        sums[path.parent] += sums[path]
    return sums


def _smooth_scores(
    page: Page, raw_scores: dict[TagPath, float], priors: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate each path's score in full to its parent's subtree, decaying per level beyond it.

    Single-block wrappers do not count as a level. Scores never cross the boundary of boilerplate or
    a tagged article, and the root only propagates among blocks that are outside any container.
    """
    root = page.paths[0]
    scores = defaultdict(float, raw_scores)
    max_score = max(raw_scores.values(), default=0)
    n_blocks = _sum_subtrees(page, Counter(block.path for block in page.blocks))
    same_prior_paths = [
        path for path in page.paths[1:] if priors[path] == priors[path.parent]
    ]
    for path in reversed(same_prior_paths):
        weight = (
            0 if path.parent is root else _DECAY_PER_LEVEL if n_blocks[path] > 1 else 1
        )
        scores[path.parent] = max(
            scores[path.parent], weight * scores[path], raw_scores.get(path, 0)
        )
    for path in same_prior_paths:
        container_weight = (
            0
            if path.parent is root
            else _DECAY_PER_LEVEL if scores[path.parent] < max_score else 1
        )
        weight = container_weight if path.tag in ("div", "td") else 1
        scores[path] = max(scores[path], weight * scores[path.parent])
    return scores
