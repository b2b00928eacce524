"""Main-text extraction by two-pass block classification (based on Pomikálek's thesis, 2011).

The context-free pass classifies each block by link density, length and stop-word density. It
labels clear cases good or bad and defers short or near-good blocks. The context-sensitive pass
resolves those from the nearest good or bad blocks before and after them.

Both passes use the markup. Blocks in menus, adverts, comments and similar boilerplate are dropped
up front, since they can also contain prose. If a page marks up its article, everything outside it
is ignored. Article boundaries count as good neighbours, so short articles are kept intact.
"""

import string
from collections import Counter
from collections.abc import Iterable, Iterator
from enum import Enum

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from linetally.llm.batches import map_texts, sanitize_text
from linetally.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by for from had has have he his i if in is it its not of on or
    she that the their they this to was we were which will with you
    als am auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
    au aux avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
    """.split())
MAX_LINK_DENSITY = 0.3
MAX_ARTICLE_LINK_DENSITY = 0.6
SHORT_CHARS = 70
LONG_CHARS = 150
LOW_STOP_DENSITY = 0.1
HIGH_STOP_DENSITY = 0.2

_SENTENCE_ENDS = tuple(".!?…。\"'”»)")

Label = Enum("Label", "GOOD BAD NEAR_GOOD SHORT")


def extract_main_text(
    pages: DataFrame, stop_words: frozenset[str] = STOP_WORDS
) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text`` and its length, ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in
    document order. Pages that are null, empty or have no main text yield an empty string.
    Rows are processed independently without a shuffle, so ids may be null or duplicated.
    """

    def extract_batch(array: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, stop_words) for html in array.to_pylist()],
            pa.string(),
        )

    extracted = pages.withColumn(
        "text", map_texts(extract_batch, sanitize_text("html"), "string")
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint")).drop("html")


def extract_page_text(html: str, stop_words: frozenset[str] = STOP_WORDS) -> str:
    """Extract the main text from a single HTML page."""
    blocks, elements = parse_blocks(html)
    blocks, article = _find_main_content(blocks, elements)
    article_mask = [article.holds(block.box) for block in blocks]
    labels = [
        _classify_context_free(*pair, stop_words)
        for pair in zip(blocks, article_mask, strict=True)
    ]
    prev_labels = list(_nearest_definite_labels(labels, article_mask))
    next_labels = list(_nearest_definite_labels(labels[::-1], article_mask[::-1]))[::-1]
    return " ".join(
        block.text
        for block, label, *neighbours in zip(
            blocks, labels, prev_labels, next_labels, strict=True
        )
        if _is_content_in_context(label, neighbours)
    )


def _classify_context_free(
    block: Block, is_in_article: bool, stop_words: frozenset[str]
) -> Label:
    if block.link_density > (
        MAX_ARTICLE_LINK_DENSITY if is_in_article else MAX_LINK_DENSITY
    ):
        return Label.BAD
    if len(block.text) < SHORT_CHARS:
        is_heading_or_sentence = block.box.tag in HEADING_TAGS or block.text.endswith(
            _SENTENCE_ENDS
        )
        is_title = block.box.tag == "h1"
        return (
            Label.NEAR_GOOD
            if is_title or (is_in_article and is_heading_or_sentence)
            else Label.SHORT
        )
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(string.punctuation) in stop_words for word in words
    ) / len(words)
    if stop_density >= HIGH_STOP_DENSITY and len(block.text) >= LONG_CHARS:
        return Label.GOOD
    return (
        Label.NEAR_GOOD
        if stop_density >= LOW_STOP_DENSITY or is_in_article
        else Label.BAD
    )


def _nearest_definite_labels(
    labels: list[Label], article_mask: list[bool]
) -> Iterator[Label]:
    """Yield each block's nearest preceding GOOD or BAD label; the article start counts as GOOD."""
    nearest, was_in_article = Label.BAD, False
    for label, is_in_article in zip(labels, article_mask, strict=True):
        if is_in_article and not was_in_article:
            nearest = Label.GOOD
        yield nearest
        nearest = label if label in (Label.GOOD, Label.BAD) else nearest
        was_in_article = is_in_article


def _is_content_in_context(label: Label, neighbours: list[Label]) -> bool:
    if label is Label.NEAR_GOOD:
        return Label.GOOD in neighbours
    if label is Label.SHORT:
        return Label.BAD not in neighbours
    return label is Label.GOOD


def _find_main_content(
    blocks: list[Block], elements: list[Element]
) -> tuple[list[Block], Element]:
    """Return the blocks left after markup filtering, and the main content element.

    Among marked-up articles, prefer one with an ``h1``, then the one with the most text of its own.
    If there is none, or it is untitled and has too small a share of the page's text, fall back to
    the element whose children contain the most text.
    """
    articles, boilerplate = _resolve_ancestry(elements)
    blocks = [block for block in blocks if block.box not in boilerplate]
    article_lengths = _text_length_by_element(
        blocks, (articles[block.box] for block in blocks)
    )
    non_article_length = article_lengths.pop(None, 0)
    titled = {articles[block.box] for block in blocks if block.box.tag == "h1"}
    article = max(
        article_lengths,
        key=lambda element: (element in titled, article_lengths[element]),
        default=None,
    )
    if article and (
        article in titled or 4 * article_lengths[article] >= non_article_length
    ):
        return [block for block in blocks if article.holds(block.box)], article
    container_lengths = _text_length_by_element(blocks, map(_container, blocks))
    return blocks, max(
        container_lengths, key=container_lengths.get, default=elements[0]
    )


def _resolve_ancestry(
    elements: list[Element],
) -> tuple[dict[Element, Element | None], set[Element]]:
    """Return each element's innermost marked-up article, and all elements within boilerplate."""
    articles, wrappers = {None: None}, set()
    for element in elements:
        articles[element] = element if element.is_article else articles[element.parent]
        # Treat every ancestor of the main article as a wrapper, even a form or a "sidebar-left".
        ancestor = {"main": element, "h1": articles[element]}.get(element.tag)
        while ancestor and ancestor not in wrappers:
            wrappers.add(ancestor)
            ancestor = ancestor.parent
    boilerplate, headers = set(), set()
    for element in (element for element in elements if element not in wrappers):
        if element.is_furniture or element.parent in boilerplate:
            boilerplate.add(element)
        if element.tag == "header" or element.parent in headers:
            headers.add(element)
    # Header content is boilerplate, except for an article's own headings.
    titles = {
        element
        for element in headers
        if element.tag in HEADING_TAGS and articles[element]
    }
    return articles, boilerplate | (headers - titles)


def _container(block: Block) -> Element:
    """Return a paragraph's parent block element, or the enclosing element for bare text."""
    element = block.box
    return (
        element.parent.box
        if element.parent and element.tag not in ("body", "div", "td")
        else element
    )


def _text_length_by_element(
    blocks: list[Block], elements: Iterable[Element | None]
) -> Counter:
    lengths = Counter()
    for block, element in zip(blocks, elements, strict=True):
        lengths[element] += len(block.text) * (1 - block.link_density)
    return lengths
