"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The context-free pass classifies each block by its length, link density and stop word density. The context-sensitive
pass assigns each ambiguous block the label of its nearest good or bad neighbours. The method follows Pomikálek,
"Removing Boilerplate and Duplicate Content from Web Corpora" (2011).

Comments, ads and notices look like ordinary prose, so semantic markup is also used where available.
"""

import re
from collections.abc import Iterable, Sequence
from enum import Enum, auto
from functools import partial
from itertools import accumulate
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.llm.arrays import make_row_udf
from anteroom.llm.corpus import stored_result
from anteroom.llm.html_blocks import HEADING_TAGS, PARAGRAPH_TAGS, Block, Element, Page

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by can for from had has have he her his i if in is it its not of on or she that the
    their there they this to was we were which will with you
    als am auch auf aus bei das dem den der des die ein eine einen er es für hat im ist mit nach nicht oder sich sie
    sind und von war wie wir wird zu
    à au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se son sont sur
    un une vous
    al como con del el ha las le lo los más no o para pero por si sin su sus una y ya""".split()
)

# Tags, ARIA roles, and class name or id tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer
    gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Class names with these prefixes describe the content rather than a page region, e.g. "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = ("category", "has", "no", "tag", "with", "without")
# On these tags, "header" refers to a section or table header rather than the page header.
_INNER_HEADERS = HEADING_TAGS - {"h1"} | {"th", "thead", "tr"}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SENTENCE_END = re.compile(r"[.!?…؟۔।։።](?!\w)|[。！？]")
_PUNCTUATION = ".,;:!?¡¿()[]\"'«»„“”‘’"

_CLASSIFIED_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "tag": pa.string(),
            "link_density": pa.float64(),
            "stop_word_density": pa.float64(),
            "first_label": pa.string(),
            "kept": pa.bool_(),
        }
    )
)


class Label(Enum):
    """A block's context-free label. ``GOOD`` and ``BAD`` are final; the others are resolved from its neighbours."""

    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


class BlockRules(NamedTuple):
    """Thresholds for the context-free pass. Lengths are in characters, and stop words must be lowercase."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    good_length: int = 200
    min_stop_word_density: float = 0.1
    good_stop_word_density: float = 0.18
    good_link_density: float = 0.25
    max_link_density: float = 0.5
    max_sentence_length: int = 400

    def stop_word_density(self, text: str) -> float:
        words = text.lower().split()
        return sum(
            [word.strip(_PUNCTUATION) in self.stop_words for word in words]
        ) / len(words)

    def has_sentences(self, text: str) -> bool:
        """Return whether the text is punctuated like prose rather than a keyword list."""
        return len(_SENTENCE_END.findall(text)) * self.max_sentence_length >= len(text)

    def label(self, block: Block, stop_word_density: float) -> Label:
        """Classify a block. Lists, tables, code and other languages have few stop words, so they stay ambiguous."""
        if block.link_density > self.max_link_density:
            return Label.SHORT if block.tag == "h1" else Label.BAD
        if len(block.text) < self.short_length:
            return Label.SHORT
        if stop_word_density < self.min_stop_word_density:
            return (
                Label.SHORT
                if block.tag in PARAGRAPH_TAGS or self.has_sentences(block.text)
                else Label.BAD
            )
        is_prose = (
            stop_word_density >= self.good_stop_word_density
            and block.link_density <= self.good_link_density
        )
        return (
            Label.GOOD
            if is_prose and len(block.text) >= self.good_length
            else Label.NEAR_GOOD
        )


@stored_result
def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the ``html`` column with the extracted article ``text`` and its length, ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden elements and user comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in document order. A single ``<br>`` becomes a space, and two end a block.

    Pages are not truncated and no shuffle is needed. A null or empty page, or one with no article, yields an empty
    string. Malformed HTML never raises an error. There is one output row per input row, including duplicates, so empty
    input produces empty output. Other columns pass through, nulls included, but existing ``text`` and ``n_chars``
    columns are overwritten.
    """
    extract_udf = make_row_udf(partial(main_text, rules=rules), pa.string())
    return (
        pages.withColumn("text", extract_udf("html"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop("html")
    )


@stored_result
def explain_blocks(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return the text, features, first-pass label and ``kept`` flag per ``page_id`` and ``block``, for rule tuning."""
    classify_udf = make_row_udf(
        partial(_classify_blocks, rules=rules), _CLASSIFIED_BLOCKS_TYPE
    )
    blocks_df = pages.select(
        "page_id", F.posexplode(classify_udf("html")).alias("block", "judged")
    )
    return blocks_df.select("page_id", "block", "judged.*")


def main_text(html: str | None, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page. See ``extract_main_text`` for details."""
    return "\n".join(
        text for text, *_, is_selected in _classify_blocks(html, rules) if is_selected
    )


def _classify_blocks(html: str | None, rules: BlockRules) -> list[tuple]:
    page = Page((html or "").removeprefix("\N{BOM}"))
    blocks = page.blocks
    boilerplate_mask = _boilerplate_mask(page)
    densities = [rules.stop_word_density(block.text) for block in blocks]
    labels = _classify_context_free(blocks, densities, boilerplate_mask, rules)
    article_elements, is_explicit = _find_article(page, labels, boilerplate_mask)
    article_mask = _coverage_mask(article_elements, len(blocks))
    labels = [
        label if in_article else Label.BAD
        for label, in_article in zip(labels, article_mask, strict=True)
    ]
    # Exclude boilerplate from the context so that an inline ad does not affect the surrounding blocks.
    context_indices = [
        idx
        for idx in range(len(blocks))
        if article_mask[idx] and not boilerplate_mask[idx]
    ]
    selected_indices = _select_blocks_by_context(
        blocks, {idx: labels[idx] for idx in context_indices}, is_explicit
    )
    return [
        (
            block.text,
            block.tag,
            block.link_density,
            density,
            label.name.lower(),
            idx in selected_indices,
        )
        for idx, (block, density, label) in enumerate(
            zip(blocks, densities, labels, strict=True)
        )
    ]


def _classify_context_free(
    blocks: list[Block],
    densities: list[float],
    boilerplate_mask: list[bool],
    rules: BlockRules,
) -> list[Label]:
    """Classify each block independently of its neighbours.

    A page may be very short or in a language with no stop word list if it has no good blocks, or if sentences lacking
    stop words amount to more than twice its good text. In that case, the title and long ambiguous blocks are promoted
    to ``GOOD``.
    """
    labels = [
        Label.BAD if is_boilerplate else rules.label(block, density)
        for block, density, is_boilerplate in zip(
            blocks, densities, boilerplate_mask, strict=True
        )
    ]
    good_chars = sum(
        len(block.text)
        for block, label in zip(blocks, labels, strict=True)
        if label is Label.GOOD
    )
    ambiguous_texts = (
        block.text
        for block, label in zip(blocks, labels, strict=True)
        if label is Label.SHORT
    )
    unknown_language_chars = sum(
        len(text)
        for text in ambiguous_texts
        if len(text) >= rules.short_length and rules.has_sentences(text)
    )
    if good_chars and unknown_language_chars <= 2 * good_chars:
        return labels
    return [
        (
            Label.GOOD
            if label is not Label.BAD
            and (block.tag == "h1" or len(block.text) >= rules.short_length)
            else label
        )
        for block, label in zip(blocks, labels, strict=True)
    ]


class _Neighbour(NamedTuple):
    """The nearest good or bad block on one side of an ambiguous block, and their number of common ancestors."""

    is_good: bool
    tag: str | None
    shared_depth: float


def _select_blocks_by_context(
    blocks: list[Block], labels: dict[int, Label], boundaries_are_good: bool
) -> set[int]:
    """Return the indices of blocks that are ``GOOD`` or inherit that label from their neighbours.

    A block between a good and a bad neighbour takes the label of the closer one in the DOM tree. On a tie, it is kept
    if it is ``NEAR_GOOD``, has the same tag as the good neighbour, or is a heading above it. The boundaries of an
    explicitly marked-up article count as good neighbours, while page boundaries count as bad ones.
    """
    depths = [block.shared_depth for block in blocks] + [0]
    boundary = _Neighbour(boundaries_are_good, None, inf if boundaries_are_good else 0)
    indices = range(min(labels, default=0), max(labels, default=-1) + 1)
    prev_neighbours = _nearest_decided(
        blocks, labels, ((idx, depths[idx + 1]) for idx in indices), boundary
    )
    next_neighbours = _nearest_decided(
        blocks, labels, ((idx, depths[idx]) for idx in reversed(indices)), boundary
    )

    def inherits_good_label(idx: int) -> bool:
        tag = blocks[idx].tag
        previous = prev_neighbours[idx]
        following = next_neighbours[idx]
        if previous.is_good == following.is_good:
            return previous.is_good
        good, bad = (previous, following) if previous.is_good else (following, previous)
        if tag in HEADING_TAGS and tag != "h1":
            return following.is_good or good.shared_depth > bad.shared_depth
        if good.shared_depth != bad.shared_depth:
            return good.shared_depth > bad.shared_depth
        return labels[idx] is Label.NEAR_GOOD or tag in (good.tag, "h1", "p")

    return {
        idx
        for idx, label in labels.items()
        if label is Label.GOOD or (label is not Label.BAD and inherits_good_label(idx))
    }


def _nearest_decided(
    blocks: list[Block],
    labels: dict[int, Label],
    traversal: Iterable[tuple[int, int]],
    nearest: _Neighbour,
) -> dict[int, _Neighbour]:
    """Map each block to the last good or bad block seen in a traversal of (index, depth shared with next) pairs."""
    neighbours = {}
    for idx, next_shared_depth in traversal:
        neighbours[idx] = nearest
        if labels.get(idx) in (Label.GOOD, Label.BAD):
            nearest = _Neighbour(
                labels[idx] is Label.GOOD, blocks[idx].tag, next_shared_depth
            )
        elif next_shared_depth < nearest.shared_depth:
            nearest = nearest._replace(shared_depth=next_shared_depth)
    return neighbours


class _PrefixSums:
    """Prefix sums of a per-block count, for constant-time range sums over any element."""

    def __init__(self, counts: Iterable[int]):
        self._sums = [0, *accumulate(counts)]

    def within(self, *elements: Element) -> int:
        return sum(
            self._sums[element.stop] - self._sums[element.start] for element in elements
        )

    def mostly_within(self, *elements: Element) -> bool:
        return 2 * self.within(*elements) >= self._sums[-1]


def _boilerplate_mask(page: Page) -> list[bool]:
    """Return a mask of the blocks that the markup identifies as boilerplate.

    Boilerplate markers are ignored on wrappers that contain the ``main`` element, or the title and most of the text,
    and for headings in an article's own header. A nested article is treated as a user comment.
    """
    blocks = page.blocks
    char_counts = _PrefixSums(len(block.text) for block in blocks)
    title_counts = _PrefixSums(block.tag == "h1" for block in blocks)
    in_article = {page.elements[0]: False}
    main_ancestors = set()
    for element in page.elements[1:]:
        in_article[element] = in_article[element.box] or element.box.tag == "article"
    for element in reversed(page.elements):
        if _is_main(element) or element in main_ancestors:
            main_ancestors.update((element, element.box))

    boilerplate_elements, article_headers = [], []
    for element in page.elements:
        markers = (
            _semantic_names(element, blocks) & _BOILERPLATE_NAMES
            | {element.tag} & _BOILERPLATE_TAGS
        )
        if not markers and not (element.tag == "article" and in_article[element]):
            continue
        can_be_wrapper = element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
        if element in main_ancestors or (
            can_be_wrapper
            and title_counts.within(element)
            and char_counts.mostly_within(element)
        ):
            continue
        is_article_header = markers == {"header"} and (
            in_article[element] or _is_main(element.box)
        )
        (article_headers if is_article_header else boilerplate_elements).append(element)
    in_boilerplate = _coverage_mask(boilerplate_elements, len(blocks))
    in_article_header = _coverage_mask(article_headers, len(blocks))
    return [
        in_boilerplate[idx]
        or (in_article_header[idx] and block.tag not in HEADING_TAGS)
        for idx, block in enumerate(blocks)
    ]


def _find_article(
    page: Page, labels: list[Label], boilerplate_mask: list[bool]
) -> tuple[list[Element], bool]:
    """Return the elements that contain the article, and whether the page explicitly marks them up as such.

    Without explicit markup, fall back to the innermost group of siblings with the same tag and class that contains
    the title and most of the good text, or else to the whole page.
    """
    content_tags = [
        block.tag if not is_boilerplate else None
        for block, is_boilerplate in zip(page.blocks, boilerplate_mask, strict=True)
    ]
    title_counts = _PrefixSums(tag == "h1" for tag in content_tags)
    content_counts = _PrefixSums(tag is not None for tag in content_tags)
    good_chars = _PrefixSums(
        len(block.text) * (label is Label.GOOD)
        for block, label in zip(page.blocks, labels, strict=True)
    )
    content_elements = [
        element for element in page.elements if content_counts.within(element)
    ]
    articles = [element for element in content_elements if element.tag == "article"]
    if explicit_elements := (
        [element for element in articles if title_counts.within(element)]
        or (
            articles
            if good_chars.mostly_within(*articles)
            or not title_counts.within(page.elements[0])
            else []
        )
        or [element for element in content_elements if _is_main(element)]
    ):
        return explicit_elements, True

    sibling_groups = {}
    for element in content_elements:
        if good_chars.within(element):
            sibling_groups.setdefault(
                (element.box, element.tag, element.attributes.get("class")), []
            ).append(element)
    groups_with_title = [
        group
        for group in sibling_groups.values()
        if title_counts.within(*group) and group[0].tag not in PARAGRAPH_TAGS
    ]
    return (
        next(
            (
                group
                for group in reversed(groups_with_title)
                if good_chars.mostly_within(*group)
            ),
            page.elements[:1],
        ),
        False,
    )


def _is_main(element: Element) -> bool:
    return "main" in (element.tag, element.attributes.get("role"))


def _semantic_names(element: Element, blocks: list[Block]) -> set[str]:
    """Return the tokens in an element's class names, id and role that identify its page region."""
    attributes = (
        ("class", "role")
        if _is_heading_anchor(element, blocks)
        else ("class", "id", "role")
    )
    tokenized_names = map(
        _split_name,
        " ".join(
            element.attributes.get(attribute, "") for attribute in attributes
        ).split(),
    )
    names = {
        word
        for words in tokenized_names
        if words and words[0] not in _MODIFIER_WORDS
        for word in words
    }
    return names - {"header"} if element.tag in _INNER_HEADERS else names


def _is_heading_anchor(element: Element, blocks: list[Block]) -> bool:
    """Return whether the id is just a heading slug, like "side-effects", not a region name like "reader-comments"."""
    if (
        "id" not in element.attributes
        or element.start == element.stop
        or blocks[element.start].tag not in HEADING_TAGS
    ):
        return False
    words = _split_name(element.attributes["id"])
    return (
        bool(words)
        and words[-1] not in _BOILERPLATE_NAMES
        and words == _split_name(blocks[element.start].text)
    )


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _coverage_mask(elements: Sequence[Element], n_blocks: int) -> list[bool]:
    depth_deltas = [0] * (n_blocks + 1)
    for element in elements:
        depth_deltas[element.start] += 1
        depth_deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]
