"""Use a page's DOM tree to determine which blocks may belong to the article.

Notices, teasers and reader comments are also prose, so text-based rules cannot reject them. They are identified by
position instead: outside the sections under the headline, or in a thread after the article's last paragraph.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

from skyledger.llm.html_blocks import HEADING_TAGS, Block, Element

# Headings for comment and related-article sections in English, French, German and Spanish.
APPENDIX_LABELS = (
    "comments?|responses?|replies|leave a (?:comment|reply)|related(?: articles| posts| stories)?|read more|see also",
    "commentaires?|(?:à )?lire aussi",
    "kommentare?|mehr zum thema",
    "comentarios?|leer más",
)
APPENDIX_LABEL = re.compile(
    rf"(?:\d+ |reader |user )?(?:{'|'.join(APPENDIX_LABELS)})(?: \(\d+\))? ?(?::|$)",
    re.I,
)

# A heading is scored by the text below it, and each headline signal multiplies that score by this factor.
_MARKUP_SIGNAL_FACTOR = 3
_MIN_PARAGRAPH_CHARS = 70
_MAJORITY_FRACTION = 0.6
_ROOT_TAGS = ("", "html", "body")


@dataclass(frozen=True)
class Article:
    """Indexes of the candidate article ``blocks``, and the ``vouched`` subset that is confirmed by markup."""

    blocks: frozenset[int] = frozenset()
    vouched: frozenset[int] = frozenset()


def locate_article(blocks: list[Block], weights: list[int], title: str) -> Article:
    """Locate the article from the blocks' prose ``weights``. Runs in time linear in the page size."""
    if not blocks:
        return Article()
    outline = _Outline(
        blocks,
        [0 if _is_heading(block) else weight for block, weight in zip(blocks, weights)],
    )
    headline_idx = outline.headline(title)
    extent = outline.extent(headline_idx)
    candidates = frozenset(extent) - outline.appendices(extent)
    confirmed = {
        i for i in candidates if blocks[i].element.is_article or i == headline_idx
    }
    if (
        headline_idx in candidates
        and (container := outline.holders[headline_idx]).tag not in _ROOT_TAGS
    ):
        confirmed.update(i for i in candidates if outline.holders[i] is container)
    return Article(candidates, frozenset(confirmed))


class _Outline:
    """Page index that maps each element to its block range (``spans``) and each block to its container (``holders``)."""

    def __init__(self, blocks: list[Block], weights: list[int]):
        self.blocks = blocks
        self.weights = weights
        self.page = range(len(blocks))
        first_indices = self._first_met(self.page)
        last_indices = self._first_met(self.page[::-1])
        self.spans = {
            element: range(first, last_indices[element] + 1)
            for element, first in first_indices.items()
        }
        self.holders = [self._holder(block.element) for block in blocks]
        self._sums = [0, *accumulate(weights)]

    def weight(self, span: range) -> int:
        return self._sums[span.stop] - self._sums[span.start]

    def headline(self, title: str) -> int | None:
        """Return the likeliest headline's index. Signals are an ``<h1>`` tag, an enclosing article and a title match."""
        headings = [block.text for block in self.blocks if _is_heading(block)]
        title_match = max(
            (text for text in set(headings) if text in title),
            key=lambda text: (len(text), text),
            default="",
        )
        container_weights = self._held(self.page)
        scores = {}
        weight_below = 0
        for i in reversed(self.page):
            block = self.blocks[i]
            if self.weights[i]:
                weight_below = container_weights[self.holders[i]]
            elif _is_heading(block):
                is_article_heading = (
                    block.element.tag in ("h1", "h2")
                    and block.element.article is not None
                )
                markup_signals = (
                    0
                    if block.link_density == 1
                    else (block.element.tag == "h1") + is_article_heading
                )
                if n_signals := markup_signals + (block.text == title_match):
                    scores[i] = (
                        weight_below + _MARKUP_SIGNAL_FACTOR * _MIN_PARAGRAPH_CHARS
                    ) * _MARKUP_SIGNAL_FACTOR**n_signals
        return max(scores, key=scores.get, default=None)

    def extent(self, headline_idx: int | None) -> range:
        """Return the span of the article element, else the headline's content, else the sections around most prose."""
        if headline_idx is not None and (
            article_element := self.blocks[headline_idx].element.article
        ):
            return self.spans[article_element]
        # Teasers also use article markup, so an article without the headline needs a sizeable share of the text.
        article_spans = [
            span for element, span in self.spans.items() if element.article is element
        ]
        if 3 * self.weight(
            largest := max(article_spans, key=self.weight, default=range(0))
        ) > self.weight(self.page):
            follows_headline = headline_idx == largest.start - 1 and not _is_heading(
                self.blocks[largest.start]
            )
            if headline_idx is None or not self.weight(
                range(headline_idx, max(headline_idx, largest.start))
            ):
                return range(largest.start - follows_headline, largest.stop)
        if headline_idx is not None and self.weight(
            range(headline_idx, self.page.stop)
        ):
            return self._opened_by(headline_idx)
        prose_weight = self.weight(self.page) - sum(
            self.weights[i] for i in self.appendices(self.page)
        )
        ancestor_spans = (
            self.spans[element] for element in _iter_ancestors(self._heart(self.page))
        )
        core = next(
            (
                span
                for span in ancestor_spans
                if self.weight(span) > _MAJORITY_FRACTION * prose_weight
            ),
            self.page,
        )
        scope = self._main_around(core.start) or self.page
        preceding = self._sections(range(scope.start, core.start))
        following = self._sections(range(core.stop, scope.stop))
        return _enclosing_span([*preceding, core, *following])

    def appendices(self, extent: range) -> set[int]:
        """Return the indexes of blocks under a label like "Comments", or in threads after the last paragraph."""
        main_container = self._heart(extent)
        paragraphs = [
            i for i in extent if self.weights[i] and self.holders[i] is main_container
        ]
        if not paragraphs:
            return set()
        first_prose_idx = next(i for i in extent if self.weights[i])
        labelled_spans = [
            self._below(i)
            for i in range(first_prose_idx + 1, extent.stop)
            if self._is_label(i)
        ]
        indices, max_stop = set(), 0
        for span in sorted(
            [*labelled_spans, *self._threads(first_prose_idx, paragraphs)],
            key=lambda span: span.start,
        ):
            indices.update(range(max(span.start, max_stop), span.stop))
            max_stop = max(max_stop, span.stop)
        return indices

    def _opened_by(self, headline_idx: int) -> range:
        """Return the span from the headline to the end of its enclosing ``<main>``, or else of the last section."""
        candidate_spans = (
            range(headline_idx, self.spans[element].stop)
            for element in _iter_ancestors(self.blocks[headline_idx].element)
        )
        main_span = self._main_around(headline_idx)
        lead_span = range(
            headline_idx,
            max(next(filter(self.weight, candidate_spans)).stop, main_span.stop),
        )
        full_span = _enclosing_span(
            [lead_span, *self._sections(range(lead_span.stop, self.page.stop))]
        )
        # Only extend past a declared content element if it holds no more than the article's lead.
        return (
            lead_span
            if main_span and 3 * self.weight(lead_span) >= self.weight(full_span)
            else full_span
        )

    def _main_around(self, idx: int) -> range:
        """Return the span of the block's outermost ancestor marked as main content, or an empty range."""
        content_elements = [
            element
            for element in _iter_ancestors(self.blocks[idx].element)
            if element.is_article
        ]
        return self.spans[content_elements[-1]] if content_elements else range(0)

    def _sections(self, span: range) -> Iterator[range]:
        """Yield prose spans that have a subheading, a ``<section>`` or sibling paragraphs, which notices lack."""
        appendices = self.appendices(self.page) if span else set()
        groups = {i: self._group(i) for i in span if i not in appendices}
        paragraph_counts = Counter(
            group
            for i, group in groups.items()
            if self.weights[i] >= _MIN_PARAGRAPH_CHARS
        )
        section_stops = defaultdict(int)
        for element, element_span in self.spans.items():
            if element.tag == "section":
                section_stops[element_span.start] = max(
                    section_stops[element_span.start], element_span.stop
                )
        section = range(0)
        for i, group in groups.items():
            block = self.blocks[i]
            is_subheading = _is_heading(block) and block.link_density < 1
            if (
                stop := max(
                    section_stops[i], self.spans[group].stop if is_subheading else 0
                )
            ) > section.stop:
                section = range(i, stop)
            is_unwrapped = (
                block.element.tag == "p"
                and block.element.parent is group
                and self.spans[group][0] < span.start
            )
            if (
                self.weights[i] >= _MIN_PARAGRAPH_CHARS
                and i not in section
                and (paragraph_counts[group] > 1 or is_unwrapped)
            ):
                is_contained = (
                    self.spans[group][0] in span and self.spans[group][-1] in span
                )
                yield self.spans[group] if is_contained else range(i, i + 1)
            elif self.weights[i] and i in section:
                yield section

    def _threads(self, first_prose_idx: int, paragraphs: list[int]) -> Iterator[range]:
        """Yield comment thread spans: nested articles, and runs of similar siblings that each have a byline."""
        sibling_spans = defaultdict(list)
        for element, span in self.spans.items():
            if span.start > first_prose_idx and element.tag in ("article", "div", "li"):
                sibling_spans[element.parent, element.tag, element.name].append(span)
        for (parent, tag, _), posts in sibling_spans.items():
            is_nested = tag == "article" and parent.article is not None
            if is_nested or (
                len(posts) > 1 and all(self._has_byline(post, tag) for post in posts)
            ):
                thread = _enclosing_span(posts)
                if thread.stop > paragraphs[-1] and not (
                    len(paragraphs) > 2 and paragraphs[0] in thread
                ):
                    yield (
                        self.spans[parent]
                        if self.spans[parent].start > paragraphs[-1]
                        else thread
                    )

    def _has_byline(self, post: range, tag: str) -> bool:
        """Return whether a post starts or ends with a short non-paragraph line. In lists, it needs a link or a date."""

        def is_byline(block: Block) -> bool:
            if len(block.text) >= _MIN_PARAGRAPH_CHARS or block.element.tag in (
                "h1",
                "h2",
                "h3",
                "figcaption",
                "td",
            ):
                return False
            looks_like_metadata = (
                block.element.tag not in ("p", "li")
                if tag != "li"
                else any(map(str.isdigit, block.text))
            )
            return looks_like_metadata or block.link_density > 0

        first = self.blocks[post[0]]
        last = self.blocks[post[-1]]
        is_section = first.element.tag == "h2" and not first.link_density
        return (
            len(post) > 1 and not is_section and (is_byline(first) or is_byline(last))
        )

    def _is_label(self, idx: int) -> bool:
        block = self.blocks[idx]
        return (_is_heading(block) or block.element.tag == "div") and bool(
            APPENDIX_LABEL.fullmatch(block.text)
        )

    def _below(self, idx: int) -> range:
        return range(idx, self.spans[self.holders[idx]].stop)

    def _held(self, span: range) -> Counter:
        container_weights = Counter()
        for i in span:
            container_weights[self.holders[i]] += self.weights[i]
        return container_weights

    def _heart(self, span: range) -> Element:
        """Return the element directly containing the most prose. Comments have separate elements, so are not summed."""
        return self._held(span).most_common(1)[0][0]

    def _holder(self, element: Element) -> Element:
        return (
            element
            if len(self.spans[element]) > 1 or element.parent is None
            else element.parent
        )

    def _group(self, idx: int) -> Element:
        """Return the block's nearest ancestor that contains other blocks, skipping any single-block wrappers."""
        ancestors = _iter_ancestors(self.blocks[idx].element)
        return next(
            (element for element in ancestors if len(self.spans[element]) > 1),
            self.holders[idx],
        )

    def _first_met(self, indices: range) -> dict[Element, int]:
        first_seen = {}
        for i in indices:
            for element in _iter_ancestors(self.blocks[i].element):
                if element in first_seen:
                    break
                first_seen[element] = i
        return first_seen


def _enclosing_span(spans: list[range]) -> range:
    return range(min(span.start for span in spans), max(span.stop for span in spans))


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _is_heading(block: Block) -> bool:
    return block.element.tag in HEADING_TAGS
