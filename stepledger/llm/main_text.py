"""Extract the main text of web pages by scoring container elements in the DOM tree.

Boilerplate elements are removed first. Each remaining paragraph is scored by length and comma count, and its
score is propagated to its ancestors with a weight that decays with distance. Each container's score is
penalized by its link density and boosted when the markup indicates an article. The highest-scoring container
is selected, along with any siblings that appear to belong to the same article. Pages are processed
independently, so no shuffle is needed.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.llm.batches import add_arrow_columns, encode_utf8
from stepledger.llm.html_blocks import HEADING_TAGS, Element, ParsedPage

# Boilerplate is identified by tag, ARIA role, or a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer form header label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright discussion disqus foot footer gdpr header login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Keywords in a class, id, role or itemprop that indicate article content.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_CONTENT_KEYWORDS = _ARTICLE_KEYWORDS | {"content", "main"}
# Class names such as "has-sidebar" or "tag-cookies" are modifiers and do not identify the element's purpose.
_MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Paragraph-level elements, including lists and quotations, which are not scored as containers.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_LANDMARK_TAGS = ("article", "main")
# (tag, class) signatures too common for a match to imply that two containers are related.
_GENERIC_SIGNATURES = (("div", None), ("td", None), ("tr", None))
_COMMAS = ",，、،"
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_CHARS = 25
_MIN_PROSE_SCORE = 10
_SIBLING_SCORE_RATIO = 0.2
_LINK_DENSITY_THRESHOLD = 0.5


class _Paragraph(NamedTuple):
    box: Element
    text: str
    link_chars: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from ``html``, adding its ``text`` and its length in code points, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are
    trimmed and joined with newlines in document order. A ``<br>`` ends a block.

    No rows are dropped. Null or empty HTML and boilerplate-only pages produce an empty string. There is no
    limit on page length or nesting depth, and score ties go to the first container. Other columns pass
    through unchanged unless their names collide with an output column.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        return {
            "text": [
                main_text(html.decode("utf-8-sig", "replace"))
                for html in html_batch.to_pylist()
            ]
        }

    return add_arrow_columns(
        pages, "text STRING", extract_batch, encode_utf8("html")
    ).withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = ParsedPage(html)
    paragraphs = _drop_comments_and_teasers(
        page, _extract_paragraphs(page, _find_boilerplate(page))
    )
    if not paragraphs:
        return ""
    tree = _ScoredTree(page, paragraphs)
    content_roots = tree.with_siblings(tree.best())
    content_elements = set(content_roots)
    for element in page.elements:
        if element.parent in content_elements and not tree.is_link_list(element):
            content_elements.add(element)
    return "\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.box in content_elements
    )


class _ScoredTree:
    """Per-container content scores: weighted totals in ``scores``, direct paragraphs only in ``own_points``."""

    def __init__(self, page: ParsedPage, paragraphs: list[_Paragraph]):
        self.page = page
        self.chars = _sum_by_subtree(
            page, ((para.box, len(para.text)) for para in paragraphs)
        )
        self.link_chars = _sum_by_subtree(
            page,
            ((para.box, para.link_chars) for para in paragraphs if para.link_chars),
        )
        nearest_container = {}
        self.landmark = {None: None}
        for element in page.elements:
            is_prose = element.tag in _PROSE_TAGS or element.box is not element
            nearest_container[element] = (
                nearest_container[element.parent] if is_prose else element
            )
            self.landmark[element] = (
                element
                if element.tag in _LANDMARK_TAGS
                else self.landmark[element.parent]
            )

        raw_scores = Counter()
        self.own_points = Counter()
        self.titled = set()
        for box, text, _ in paragraphs:
            score = (
                min(len(text) / _MIN_PARAGRAPH_CHARS, 1)
                + min(len(text) / 100, 3)
                + sum(map(text.count, _COMMAS))
            )
            # Treat a <div> that contains only this text as a paragraph.
            ancestor = nearest_container[
                box.parent if box.tag == "div" and self.chars[box] == len(text) else box
            ]
            self.own_points[ancestor] += score
            if box.tag == "h1":
                self.titled |= {ancestor, self.landmark[box] or ancestor}
            for weight in _ANCESTOR_WEIGHTS:
                raw_scores[ancestor] += weight * score
                if not (ancestor := nearest_container.get(ancestor.parent)):
                    break
        self.scores = Counter(
            {
                element: total * self._weight(element)
                for element, total in raw_scores.items()
            }
        )

    def _weight(self, element: Element) -> float:
        """Return the fraction of non-link text, doubled for each content signal.

        The signals are a content keyword, an enclosing landmark, a title, and a title accompanied by prose.
        """
        landmark = self.landmark[element]
        has_title = element is not self.page.root and (
            element in self.titled or landmark in self.titled
        )
        has_title_and_prose = has_title and self.own_points[element] >= _MIN_PROSE_SCORE
        n_signals = (
            _has_content_keyword(element)
            + bool(landmark)
            + has_title
            + has_title_and_prose
        )
        return (1 - self.link_density(element)) * 2**n_signals

    def link_density(self, element: Element) -> float:
        return min(self.link_chars[element] / max(self.chars[element], 1), 1)

    def is_link_list(self, element: Element) -> bool:
        return (
            element.tag in ("div", "ol", "section", "table", "ul")
            and self.link_density(element) > _LINK_DENSITY_THRESHOLD
        )

    def best(self) -> Element:
        """Return the top-scoring container, expanded to its enclosing article or to wrappers that add no text."""
        best = max(self.scores, key=self.scores.get)
        if (landmark := self.landmark[best]) and landmark.tag == "article":
            return landmark
        while (
            best.parent
            and best.tag != "main"
            and self.chars[best.parent] == self.chars[best]
        ):
            best = best.parent
        title_in_parent = best.parent in self.titled and best not in self.titled
        return (
            best.parent
            if title_in_parent
            and (best.parent.tag == "main" or _has_content_keyword(best.parent))
            else best
        )

    def with_siblings(self, best: Element) -> list[Element]:
        """Return ``best``, its preceding title, and siblings that share its signature or directly contain prose.

        Paragraphs nested deeper in a sibling are ignored, since that structure is typical of comment and teaser lists.
        """
        min_score = _SIBLING_SCORE_RATIO * max(self.own_points.values())
        is_landmark = best.tag in _LANDMARK_TAGS
        selected, precedes_best = [best], True
        for sibling in self.page.elements:
            precedes_best &= sibling is not best
            if (
                sibling.parent is not best.parent
                or not self.chars[sibling]
                or self.link_density(sibling) > 0.25
            ):
                continue
            if best in self.titled and (precedes_best or is_landmark):
                continue
            if sibling.tag in HEADING_TAGS or sibling in self.titled:
                include = precedes_best and (not is_landmark or sibling.tag == "h1")
            elif _element_signature(sibling) == _element_signature(best):
                include = self.own_points[sibling] >= min_score or not (
                    is_landmark or _element_signature(best) in _GENERIC_SIGNATURES
                )
            elif sibling.tag in _PROSE_TAGS:
                include = not is_landmark and self.chars[sibling] > 80
            else:
                include = not is_landmark and self.own_points[sibling] >= max(
                    min_score, _MIN_PROSE_SCORE
                )
            if include:
                selected.append(sibling)
        return selected


def _has_content_keyword(element: Element) -> bool:
    return not _CONTENT_KEYWORDS.isdisjoint(
        _tokenize_attributes(element, "class", "id", "role", "itemprop")
    )


def _element_signature(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _extract_paragraphs(
    page: ParsedPage, boilerplate: set[Element]
) -> list[_Paragraph]:
    paragraphs = []
    for block in page.blocks:
        runs = [run for run in block.runs if run[1] not in boilerplate]
        if runs and (text := " ".join("".join([text for text, _ in runs]).split())):
            link_chars = sum(
                [
                    len(" ".join(text.split()))
                    for text, element in runs
                    if element.in_link
                ]
            )
            paragraphs.append(_Paragraph(block.box, text, link_chars))
    return paragraphs


def _drop_comments_and_teasers(
    page: ParsedPage, paragraphs: list[_Paragraph]
) -> list[_Paragraph]:
    """Drop comments and teasers that lack boilerplate markers, unless the page has no other content.

    They are detected as siblings after the title that share a signature, each containing prose and a line of
    mostly link text, but no unlinked heading.
    """
    title_index = next(
        (i for i, para in enumerate(paragraphs) if para.box.tag == "h1"),
        len(paragraphs),
    )
    link_lines = [
        para
        for para in paragraphs[title_index:]
        if para.link_chars > _LINK_DENSITY_THRESHOLD * len(para.text)
    ]
    if len(link_lines) < 2:
        return paragraphs
    link_line_counts = _sum_by_subtree(page, ((para.box, 1) for para in link_lines))
    block_counts = _sum_by_subtree(page, ((para.box, 1) for para in paragraphs))
    heading_counts = _sum_by_subtree(
        page,
        (
            (box, 1)
            for box, _, link_chars in paragraphs
            if box.tag in HEADING_TAGS and not link_chars
        ),
    )
    candidates = [
        box
        for box, count in link_line_counts.items()
        if box.parent and count < block_counts[box] and not heading_counts[box]
    ]
    title_parent = paragraphs[title_index].box.parent
    signature_counts = Counter(
        (box.parent, _element_signature(box)) for box in candidates
    )
    excluded = {
        box
        for box in candidates
        if signature_counts[box.parent, _element_signature(box)] > 1
        and box.parent is not title_parent
    }
    for element in page.elements:
        if element.parent in excluded:
            excluded.add(element)
    remaining = [para for para in paragraphs if para.box not in excluded]
    return (
        remaining
        if any(para.box.tag not in HEADING_TAGS for para in remaining[title_index:])
        else paragraphs
    )


def _find_boilerplate(page: ParsedPage) -> set[Element]:
    """Return the elements with boilerplate markers and their descendants.

    The exceptions are wrappers around ``<main>`` or around a title with prose, headings in an article's own
    header, and syntax-highlighted code, which uses class names such as "comment".
    """
    run_lengths = [
        (element, len(text))
        for block in page.blocks
        if block.box.tag == "p"
        for text, element in block.runs
    ]
    prose_chars = _sum_by_subtree(page, run_lengths)
    main_counts = _sum_by_subtree(
        page, ((element, 1) for element in page.elements if element.tag == "main")
    )
    title_counts = _sum_by_subtree(
        page, ((element, 1) for element in page.elements if element.tag == "h1")
    )
    boilerplate = set()
    in_article = set()
    in_code = set()
    article_headers = set()
    for element in page.elements:
        if element.parent in in_article or not _ARTICLE_KEYWORDS.isdisjoint(
            [element.tag, *_tokenize_attributes(element, "class")]
        ):
            in_article.add(element)
        if element.parent in article_headers and element.tag in HEADING_TAGS:
            continue
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif element.parent in in_code or element.tag in ("code", "pre"):
            in_code.add(element)
        elif markers := _get_boilerplate_markers(element):
            is_header = not markers.isdisjoint(("banner", "header", "masthead"))
            if not (
                main_counts[element]
                or (
                    title_counts[element]
                    and not is_header
                    and 3 * prose_chars[element] > prose_chars[page.root]
                )
            ):
                boilerplate.add(element)
                if is_header and (
                    element in in_article or element.parent.tag == "main"
                ):
                    article_headers.add(element)
    return boilerplate


def _get_boilerplate_markers(element: Element) -> set[str]:
    markers = {element.tag} & _BOILERPLATE_TAGS
    if not (attributes := element.attributes):
        return markers
    hidden_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    if (
        hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        markers.add("hidden")
    # Ignore heading ids, which are usually slugs of the heading text.
    tokens = (
        _tokenize_attributes(element, "class")
        if element.tag in HEADING_TAGS
        else _tokenize_attributes(element, "class", "id")
    )
    return (
        markers
        | _BOILERPLATE_KEYWORDS.intersection(tokens)
        | _BOILERPLATE_ROLES.intersection(_tokenize_attributes(element, "role"))
    )


def _tokenize_attributes(element: Element, *attributes: str) -> Iterator[str]:
    for attribute in attributes:
        for name in element.attributes.get(attribute, "").split():
            tokens = [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)]
            if _MODIFIER_KEYWORDS.isdisjoint(tokens):
                yield from tokens


def _sum_by_subtree(page: ParsedPage, values: Iterable[tuple[Element, int]]) -> Counter:
    sums = Counter()
    for element, value in values:
        sums[element] = sums.get(element, 0) + value
    if sums:
        for element in page.elements[:0:-1]:
            if element in sums:
                sums[element.parent] = sums.get(element.parent, 0) + sums[element]
    return sums
