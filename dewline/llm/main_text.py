"""Extract the main text of web pages using tag path ratios.

Each text block has a tag path from the root to its element. An article's paragraphs share one path
with a lot of text and punctuation; menus, notices and comments have paths with little of either
per block or per parent. For each page:

1. Sum text length and punctuation per path, and normalize by block count and parent count.
2. Combine these ratios into one score, discounted by link density and weighted by the content and
   boilerplate names along the path.
3. Smooth the scores over the path tree, so that headings, lists and quotations inherit from the
   score of neighbouring paragraphs.
4. Select the blocks of all paths that reach a given fraction of the maximum score.

Each path component is a tag plus its name tokens. Unnamed wrappers would be indistinguishable, so
they are identified by their child tags. When the markup identifies the article element, paths that
can't belong to it are excluded, so that long comments can't outscore a short article.
"""

import re
from dataclasses import dataclass
from statistics import geometric_mean

import pyarrow as pa
from pyspark.sql import DataFrame

from dewline.llm.html_blocks import ADVERT_NAMES, Element, parse_blocks
from dewline.llm.text import decode_texts, make_text_udf

THRESHOLD = 0.6

# Prose elements, as opposed to wrappers such as ``div``.
_PARAGRAPH_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
_PROSE_TAGS = _PARAGRAPH_TAGS | frozenset(
    "a blockquote caption dd dl dt figcaption figure header hgroup li ol pre table tbody td tfoot "
    "th thead tr ul".split()
)

# Content that often has its own wrapper, for scrolling or highlighting.
_EMBEDDED_CONTENT_TAGS = frozenset("blockquote figure pre table".split())

# Tags, roles and class or id tokens that usually mark the article, its sections, or boilerplate.
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_ARTICLE_SECTION_NAMES = frozenset(
    "abstract body content intro lead lede standfirst summary".split()
)
_BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright dialog disclaimer discussion foot footer form gdpr header masthead "
    "menu modal nav navbar navigation notice pager pagination popup related replies reply share "
    "sharing side sidebar signup social toolbar widget".split()
)
_PUNCTUATION = re.compile(r"[.,;:!?…、。！，？،।]")

_CONTENT_WEIGHT = 4.0
_HEADLINE_WEIGHT = 6.0
_BOILERPLATE_WEIGHT = 0.01
_MIN_NON_LINK_RATIO = 0.02
# A block whose link density exceeds this threshold is treated as a single link.
_LINK_DENSITY_THRESHOLD = 0.7
# Decay factors applied to the score and to headline proximity at each wrapper.
_WRAPPER_DECAY = 0.35
_HEADLINE_DECAY = 0.8


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add a ``text`` column with all content blocks of ``html``, in order and space-separated.

    A path is content if it scores at least ``threshold`` times the page's maximum, ties included.
    Character references are decoded, and whitespace within a block is collapsed. Malformed HTML is
    parsed on a best-effort basis, and a page that is null or has no visible text yields an empty
    string. Rows are processed independently, without a shuffle. An existing ``text`` column is
    overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, threshold) for html in decode_texts(html_batch)],
            "string",
        )

    return pages.withColumn("text", make_text_udf(extract_batch, "string")("html"))


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text of a single page."""
    paths, blocks = _aggregate_by_path(html)
    candidates = _find_candidate_paths(paths)
    scores = _smooth_scores(
        {path: path.score() if path in candidates else 0.0 for path in paths}
    )
    min_score = threshold * max(scores.values())
    content_paths = {
        path
        for path in candidates
        if scores[path] >= min_score > 0 and not path.is_menu()
    }
    return " ".join(text for path, text in blocks if path in content_paths)


@dataclass(eq=False, slots=True)
class _Path:
    """A tag path with its structural features and aggregate statistics for its text blocks."""

    parent: "_Path | None" = None
    tag: str = ""
    in_content: bool = False
    n_frames: int = 0
    near_headline: float = 0.0
    article: "_Path | None" = None
    is_part: bool = False
    n_elements: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    n_marks: int = 0
    n_linked: int = 0

    def step(self, element: Element) -> "_Path":
        """Create a child path that extends this path with ``element``."""
        names = element.names | {element.tag}
        # An article's own header contains its headline, so it isn't boilerplate.
        is_article_header = self.in_content and names & _BOILERPLATE_NAMES == {"header"}
        headline_proximity = self.near_headline * (
            1 if element.tag in _PROSE_TAGS else _HEADLINE_DECAY
        )
        is_section = (
            (element.tag == "section" and self.tag in ("article", "section"))
            or (self.tag == "article" and bool(names & _ARTICLE_SECTION_NAMES))
            or (
                len(element.child_tags) == 1
                and element.child_tags[0] in _EMBEDDED_CONTENT_TAGS
            )
        )
        path = _Path(
            self,
            "header" if is_article_header else element.tag,
            in_content=self.in_content or bool(names & _CONTENT_NAMES),
            n_frames=self.n_frames
            + (bool(names & _BOILERPLATE_NAMES) and not is_article_header),
            near_headline=1.0 if "h1" in element.child_tags else headline_proximity,
            is_part=is_section,
        )
        path.article = self.article or (path if element.tag == "article" else None)
        return path

    def score(self) -> float:
        """Multiply the geometric means of the text and punctuation ratios by the path's weights."""
        if not self.n_blocks:
            return 0.0
        container = self.parent if self.parent and self.parent.parent else self
        # Comments are as long as paragraphs, but each has its own parent element.
        divisors = 1, self.n_blocks, *[max(container.n_elements, 1)] * 4
        length_score = geometric_mean(self.n_chars / divisor for divisor in divisors)
        punctuation_score = (
            geometric_mean(1 + self.n_marks / divisor for divisor in divisors) ** 0.25
        )
        non_link_ratio = max(1 - self.n_linked / self.n_chars, _MIN_NON_LINK_RATIO)
        name_weight = (
            _CONTENT_WEIGHT**self.in_content * _BOILERPLATE_WEIGHT**self.n_frames
        )
        return (
            length_score
            * punctuation_score
            * non_link_ratio
            * name_weight
            * _HEADLINE_WEIGHT**self.near_headline
        )

    def affinity(self) -> float:
        """Return the fraction of a score that propagates between this path and its parent."""
        if self.n_frames > self.parent.n_frames:
            return 0.0
        # Treat repeated sibling elements that each contain a text block as paragraphs.
        is_paragraph_like = (
            self.n_blocks >= self.n_elements >= 3 * self.parent.n_elements > 0
        )
        return (
            1.0
            if self.tag in _PROSE_TAGS or self.is_part or is_paragraph_like
            else _WRAPPER_DECAY
        )

    def upward_affinity(self) -> float:
        """Return the fraction of the score propagated to the parent, undecayed for an article."""
        if self.parent.tag == "article" and self.affinity():
            return 1.0
        # A cell with the top-scoring text implies a layout table, whose other cells aren't content.
        return self.affinity() * (_WRAPPER_DECAY if self.tag == "td" else 1)

    def is_menu(self) -> bool:
        """Return whether this path's blocks are links outside a heading or paragraph."""
        return self.tag == "a" and self.parent.tag not in _PARAGRAPH_TAGS


def _aggregate_by_path(html: str) -> tuple[list[_Path], list[tuple[_Path, str]]]:
    """Return a page's paths with their statistics, parents first, and each block's path and text."""
    (body, *elements), blocks = parse_blocks(html)
    root = _Path()
    path_by_key = {}
    path_by_element = {body: root}
    path_blocks = []

    def register_element(element: Element) -> _Path:
        parent = path_by_element[element.parent]
        key = parent, element.tag, _get_element_signature(element)
        if key not in path_by_key:
            path_by_key[key] = parent.step(element)
        path_by_key[key].n_elements += 1
        return path_by_key[key]

    for element in elements:
        path_by_element[element] = register_element(element)
    for element, text, n_linked in blocks:
        is_link = n_linked > _LINK_DENSITY_THRESHOLD * len(text)
        path = (
            register_element(Element("a", parent=element))
            if is_link
            else path_by_element[element]
        )
        path.n_blocks += 1
        path.n_chars += len(text)
        path.n_marks += len(_PUNCTUATION.findall(text))
        path.n_linked += n_linked
        path_blocks.append((path, text))
    return [root, *path_by_key.values()], path_blocks


def _get_element_signature(element: Element) -> frozenset[str]:
    """Return the signature that siblings with the same tag must share to be on the same path."""
    child_tags = frozenset(element.child_tags)
    # Article fragments separated by ads belong to one path, regardless of their names.
    is_article_fragment = (
        element.parent.tag == "article"
        and "p" in child_tags
        and child_tags <= _PARAGRAPH_TAGS - {"h1"}
    )
    if is_article_fragment and _BOILERPLATE_NAMES.isdisjoint(element.names):
        return _PARAGRAPH_TAGS
    is_wrapper = element.tag not in _PROSE_TAGS or element.tag == "td"
    return element.names or (child_tags if is_wrapper else frozenset())


def _find_candidate_paths(paths: list[_Path]) -> set[_Path]:
    """Return the paths that may contain main content, based on the markup."""
    articles_with_text = {
        path.article
        for path in paths
        if path.article and path.n_frames == path.article.n_frames
        if path.n_blocks and path.tag == "p"
    }
    headlines = [path for path in paths if path.tag == "h1"]
    min_boilerplate_depth = min(
        (path.n_frames for path in [*headlines, *articles_with_text]), default=0
    )
    articles_with_headline = articles_with_text & {
        path.article for path in headlines if path.n_frames == min_boilerplate_depth
    }
    # Articles that repeat under one path are teasers or comments.
    if main_articles := {
        article for article in articles_with_headline if article.n_elements == 1
    }:
        return {
            path
            for path in paths
            if path.article in main_articles and path.n_frames == min_boilerplate_depth
        }
    if any(not article.n_frames for article in articles_with_text):
        return {path for path in paths if not path.n_frames}
    # Boilerplate such as a form may wrap the whole page, so only exclude it if there is marked
    # content outside it.
    if any(path.in_content and not path.n_frames for path in paths):
        return {path for path in paths if path.in_content or not path.n_frames}
    return set(paths)


def _smooth_scores(scores: dict[_Path, float]) -> dict[_Path, float]:
    """Combine each score with the highest propagated through the tree, capped at the maximum."""
    smoothed = dict(scores)
    child_paths = list(scores)[1:]
    max_score = max(scores.values())
    for path in reversed(child_paths):
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * path.upward_affinity()
        )
    for path in child_paths:
        # A headline is often just outside the wrapper of the article body.
        is_headline = path.tag == "h1" and path.n_elements == 1
        inherited_score = (
            smoothed[path.parent] * path.affinity() / _WRAPPER_DECAY**is_headline
        )
        is_wrapper = path.affinity() < 1 and smoothed[path.parent] > smoothed[path]
        combined_score = (
            smoothed[path] + inherited_score
            if is_wrapper
            else max(smoothed[path], inherited_score)
        )
        smoothed[path] = min(combined_score, max_score)
    return smoothed
