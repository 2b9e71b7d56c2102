"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Follows Pomikálek (2011), "Removing boilerplate and duplicate content from web corpora". The first pass is
context-free and classifies each block by link density, length and stop-word density. That is unreliable for short
and borderline blocks, so in the second pass they inherit the label of their nearest good or bad neighbours.

Semantic markup is used where available: declared boilerplate is dropped, and the article element breaks ties in the
second pass. Prose that ``page_outline`` places outside the article is treated as a notice or comment and dropped.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from skyledger.llm.frames import expand_struct, unwrap_rows, wrap_rows
from skyledger.llm.html_blocks import HEADING_TAGS, Block, parse_page
from skyledger.llm.page_outline import APPENDIX_LABEL, Article, locate_article
from skyledger.llm.stop_words import STOP_WORDS
from skyledger.llm.text import apply_text_udf

GOOD = "good"
NEARLY_GOOD = "nearly good"
SHORT = "short"
BAD = "bad"

_WORD = re.compile(r"\w+")
# Text without stop words is down-weighted by this factor when locating the article.
_UNCERTAINTY_MARGIN = 10


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters, and the stop-word densities assume a short stop-word list."""

    max_link_density: float = 0.5
    short_below: int = 70
    long_from: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block) -> str:
        """Classify a block without considering its neighbours."""
        if block.link_density > self.max_link_density:
            is_sentence = (
                block.element.tag == "p"
                and block.link_density < 1
                and not APPENDIX_LABEL.match(block.text)
            )
            return SHORT if is_sentence or block.element.tag == "h1" else BAD
        if _is_copyright(block):
            return SHORT if block.element.tag == "p" else BAD
        if len(block.text) < self.short_below:
            return SHORT
        words = _WORD.findall(block.text.lower())
        stop_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if stop_density < self.low_stop_density:
            # Code and other languages also have few stop words, so defer paragraphs to the second pass.
            return SHORT if block.element.tag in ("p", "pre", *HEADING_TAGS) else BAD
        return (
            GOOD
            if stop_density >= self.high_stop_density
            and len(block.text) >= self.long_from
            else NEARLY_GOOD
        )

    def weigh(self, block: Block, label: str) -> int:
        """Return the prose weight of a classified block. Only bad, link-heavy blocks have weight 0."""
        if label != BAD:
            return len(block.text)
        return (
            0
            if block.link_density > self.max_link_density
            else 1 + len(block.text) // _UNCERTAINTY_MARGIN
        )


@dataclass(frozen=True)
class _Neighbour:
    """The nearest good or bad block in one direction, with its DOM depth and number of common ancestors."""

    label: str
    depth: int
    shared_depth: int


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the good blocks of the full ``html``, in document order, one per line.

    The text is empty if the page is null, empty or all boilerplate. Pages are processed independently, so there is no
    shuffle. See the package docstring for how duplicate rows, extra columns and empty DataFrames are handled.
    """
    extracted = apply_text_udf(
        partial(_extract_text_batch, rules), "text string", make_valid_utf8("html")
    )
    return unwrap_rows(wrap_rows(pages, expand_struct(extracted)), "text")


def extract_page_text(html: str | None, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    title, all_blocks = parse_page(html or "")
    blocks = list(_drop_boilerplate(all_blocks))
    labels = list(map(rules.classify, blocks))
    weights = list(map(rules.weigh, blocks, labels))
    article = locate_article(blocks, weights, title)
    if _lacks_stop_words(blocks, labels, weights, article, rules):
        # The stop-word list does not cover this article's language, so do not reject its blocks for low density.
        lenient_rules = replace(rules, low_stop_density=0)
        labels = [
            lenient_rules.classify(blocks[i]) if i in article.vouched else label
            for i, label in enumerate(labels)
        ]
    labels = _classify_by_context(
        blocks, _restrict_to_article(labels, weights, article), article
    )
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == GOOD
    )


def _lacks_stop_words(
    blocks: list[Block],
    labels: list[str],
    weights: list[int],
    article: Article,
    rules: BlockRules,
) -> bool:
    """Return whether the first pass labelled under a third of the text in the article's longer blocks as prose."""
    sizes = {
        i: size
        for i in article.blocks
        if weights[i] and (size := len(blocks[i].text)) >= rules.short_below
    }
    return 3 * sum(
        size for i, size in sizes.items() if labels[i] in (GOOD, NEARLY_GOOD)
    ) < sum(sizes.values())


def _restrict_to_article(
    labels: list[str], weights: list[int], article: Article
) -> list[str]:
    """Label blocks outside the article as bad. If no good block remains, promote the longest undecided one."""
    labels = [label if i in article.blocks else BAD for i, label in enumerate(labels)]
    if GOOD not in labels and (
        undecided := [i for i, label in enumerate(labels) if label != BAD]
    ):
        labels[max(undecided, key=weights.__getitem__)] = GOOD
    return labels


def _drop_boilerplate(blocks: list[Block]) -> Iterator[Block]:
    """Yield the non-boilerplate blocks, recomputing ``shared_depth`` relative to the previous retained block."""
    shared_depth = 0
    for block in blocks:
        shared_depth = min(shared_depth, block.shared_depth)
        if not _is_boilerplate(block):
            yield replace(block, shared_depth=shared_depth)
            shared_depth = block.depth


def _is_boilerplate(block: Block) -> bool:
    element = block.element
    is_headline = (
        element.tag in ("h1", "h2")
        if element.is_article_header
        else element.tag == "h1" and element.article
    )
    return element.is_furniture and not is_headline


def _is_copyright(block: Block) -> bool:
    return "©" in block.text[:40]


def _classify_by_context(
    blocks: list[Block], labels: list[str], article: Article
) -> list[str]:
    """Run the second pass. Each page boundary acts as a bad neighbour with the smallest shared depth on the page."""
    boundary = _Neighbour(
        BAD, 0, min((block.shared_depth for block in blocks[1:]), default=0)
    )
    shared_depths = [
        boundary.shared_depth,
        *(block.shared_depth for block in blocks[1:]),
        boundary.shared_depth,
    ]
    prev_neighbours = _find_decided_neighbours(
        boundary, zip(blocks, labels, shared_depths)
    )
    next_neighbours = _find_decided_neighbours(
        boundary, zip(blocks[::-1], labels[::-1], shared_depths[::-1])
    )[::-1]
    good_parents = {
        block.element.parent
        for block, label in zip(blocks, labels)
        if label == GOOD and block.element.tag == "p"
    }
    last_good_idx = max(
        (i for i, label in enumerate(labels) if label == GOOD), default=0
    )

    def resolve_label(
        idx: int, block: Block, label: str, previous: _Neighbour, following: _Neighbour
    ) -> str:
        if label in (GOOD, BAD):
            return label
        # Keep sibling paragraphs together even when a link bar separates them.
        if (
            block.element.tag == "p"
            and block.element.parent in good_parents
            and label == NEARLY_GOOD
        ):
            return GOOD
        if previous.label != following.label:
            return (
                GOOD
                if idx in article.vouched
                or _resolve_tie_as_good(block, label, previous, following)
                else BAD
            )
        # Prose, or a heading above good text, offsets two bad neighbours, so the markup breaks the tie.
        is_likely_content = label == NEARLY_GOOD or (
            block.element.tag in HEADING_TAGS and idx < last_good_idx
        )
        return GOOD if is_likely_content and idx in article.vouched else previous.label

    return list(
        map(
            resolve_label,
            range(len(blocks)),
            blocks,
            labels,
            prev_neighbours,
            next_neighbours,
        )
    )


def _resolve_tie_as_good(
    block: Block, label: str, previous: _Neighbour, following: _Neighbour
) -> bool:
    """Return whether to keep a block between a good and a bad neighbour, based on DOM proximity, then block type."""
    good, bad = (
        (previous, following) if previous.label == GOOD else (following, previous)
    )
    if block.element.tag == "h1" and good is following:
        return True
    if good.shared_depth < bad.shared_depth:
        return False
    is_sibling = good.shared_depth >= good.depth - 1
    is_prose = (label == NEARLY_GOOD or block.element.tag == "p") and not (
        block.link_density or _is_copyright(block)
    )
    is_content_heading = block.element.tag in HEADING_TAGS and good is following
    return is_content_heading or (
        is_sibling and (is_prose or good.shared_depth > bad.shared_depth)
    )


def _find_decided_neighbours(
    boundary: _Neighbour, items: Iterable[tuple[Block, str, int]]
) -> list[_Neighbour]:
    """Return each block's last preceding good or bad block. Items include the depth shared with the previous item."""
    neighbours, nearest = [], boundary
    for block, label, shared_depth in items:
        neighbours.append(
            _Neighbour(
                nearest.label, nearest.depth, min(nearest.shared_depth, shared_depth)
            )
        )
        nearest = (
            _Neighbour(label, block.depth, block.depth)
            if label in (GOOD, BAD)
            else neighbours[-1]
        )
    return neighbours


def _extract_text_batch(rules: BlockRules, pages: pa.Array) -> dict:
    return {
        "text": pa.array(
            [extract_page_text(html, rules) for html in pages.to_pylist()], pa.string()
        )
    }
