"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, stop word density and link
density, leaving short blocks unclassified. In the second pass, unclassified blocks inherit a
label from the nearest classified blocks before and after them (Pomikálek, "Removing
Boilerplate and Duplicate Content from Web Corpora").

Where available, semantic markup is used first to filter out menus, footers, adverts, comments
and similar boilerplate, along with everything outside the article.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, char_length

from docmirror.llm.corpus import sanitize_text
from docmirror.llm.html_blocks import Block, Element, parse_page

# The most common function words of English, German, French and Spanish, two lines for each.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she
    that the their they this to was we were which will with would you
    als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist
    mit nach nicht sich sie sind und von war werden wie zu
    au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas plus pour
    que qui sa se son sont sur un une vous
    al como con de del el en es esta la las lo los más no o para pero por que se si sin su sus un
    una y ya
    """.split())
_PUNCTUATION = ".,;:!?\"'()«»„“”¿¡"
_CONTAINER_TAGS = ("article", "div", "form", "section")
# Minimum fraction of the non-link text a page section needs to be treated as the article.
_ARTICLE_SHARE = 1 / 3
_SUBHEADING_TAGS = ("h2", "h3", "h4", "h5", "h6")
# Comment section headings, in the same languages as the stop words.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |readers?'? |user |leser)?(comments?|kommentare?|commentaires?|comentarios?)"
    r"( \(\d+\))?:?|\d+ (repl(y|ies)|responses?)|(add|leave|post) a (comment|reply)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for classifying blocks as content or boilerplate.

    Long blocks with high stop word density are content; blocks with high link density are
    boilerplate. Long blocks with almost no stop words are also boilerplate, unless they are
    paragraphs. Inside a marked article, any language is accepted and only blocks that consist
    almost entirely of links are dropped.
    """

    stop_words: frozenset[str] = STOP_WORDS
    long_chars: int = 150
    high_stop_density: float = 0.2
    low_stop_density: float = 0.05
    max_link_density: float = 0.4
    max_article_link_density: float = 0.8


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the ``html`` column with the full page's main ``text`` and its ``n_chars``.

    Null, empty and boilerplate-only pages yield an empty string. Malformed markup is parsed on
    a best-effort basis. Rows are processed independently. Existing ``text`` and ``n_chars``
    columns are overwritten and all other columns are preserved.
    """

    @arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (html_to_main_text(html.as_py(), rules) for html in batch), pa.string()
        )

    extracted = pages.withColumn("text", extract(sanitize_text("html"))).drop("html")
    return extracted.withColumn("n_chars", char_length("text").cast("bigint"))


def html_to_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return a page's content blocks in document order, joined by spaces."""
    blocks, elements = parse_page(html)
    indices, in_article = _filter_by_markup(blocks, elements)
    labels = {idx: _classify_block(blocks[idx], rules, in_article) for idx in indices}
    unclassified = [idx for idx in indices if labels[idx] is None]
    if unclassified and not any(labels.values()):
        # A short article has no long block, so fall back to its highest-priority block.
        best_idx = max(unclassified, key=lambda idx: _block_priority(blocks[idx]))
        is_prose = (
            _stop_word_density(blocks[best_idx], rules) >= rules.high_stop_density
        )
        labels[best_idx] = in_article or is_prose or blocks[best_idx].element.tag == "p"

    prev_classified = dict(_nearest_classified_blocks(indices, labels))
    next_classified = dict(_nearest_classified_blocks(indices[::-1], labels))

    def is_content_by_context(idx: int) -> bool:
        neighbours = (prev_classified[idx], next_classified[idx])
        content_indices = [i for i in neighbours if i is not None and labels[i]]
        if in_article:
            return bool(content_indices) or None in neighbours
        is_title = (
            blocks[idx].element.tag == "h1" and next_classified[idx] in content_indices
        )
        return (
            len(content_indices) == 2
            or is_title
            or any(_shares_container(blocks, idx, i) for i in content_indices)
        )

    selected = (
        i
        for i in indices
        if labels[i] or (labels[i] is None and is_content_by_context(i))
    )
    return " ".join(blocks[idx].text for idx in selected)


def _classify_block(block: Block, rules: BlockRules, in_article: bool) -> bool | None:
    """Classify a block in isolation: True for content, False for boilerplate, None if unclear."""
    is_long = len(block.text) >= rules.long_chars
    is_paragraph = block.element.tag in ("p", "pre")
    if block.link_density > rules.max_article_link_density:
        return None if in_article and block.element.tag == "h1" else False
    if block.link_density > rules.max_link_density and not (in_article or is_paragraph):
        return False
    if not is_long:
        return False if "©" in block.text and not in_article else None
    density = _stop_word_density(block, rules)
    if density >= rules.high_stop_density:
        return True
    return (
        False
        if density < rules.low_stop_density and not (in_article or is_paragraph)
        else None
    )


def _stop_word_density(block: Block, rules: BlockRules) -> float:
    words = block.text.lower().split()
    return sum([word.strip(_PUNCTUATION) in rules.stop_words for word in words]) / len(
        words
    )


def _block_priority(block: Block) -> tuple[bool, int]:
    return block.element.tag == "p", len(block.text)


def _nearest_classified_blocks(
    indices: list[int], labels: dict
) -> Iterator[tuple[int, int | None]]:
    last_classified = None
    for idx in indices:
        yield idx, last_classified
        if labels[idx] is not None:
            last_classified = idx


def _shares_container(blocks: list[Block], idx: int, neighbour_idx: int) -> bool:
    """Return whether a block at the content boundary shares a container with its neighbour."""
    element = blocks[idx].element
    other = blocks[neighbour_idx].element
    if element.tag == "div" and element is not other:
        return (
            other.tag == "div"
            and element.parent is other.parent
            and element.parent.tag != "body"
        )
    if (
        element.parent is not other.parent
        and element.parent
        and element.parent.tag == "div"
    ):
        return other.holds(idx)
    return (other.parent or other).holds(idx)


def _filter_by_markup(
    blocks: list[Block], elements: list[Element]
) -> tuple[list[int], bool]:
    """Return candidate block indices based on markup, and whether they form a marked article."""
    indices = _drop_comment_sections(blocks, _drop_boilerplate(blocks, elements))
    non_link_chars = [0.0] * len(blocks)
    for idx in indices:
        non_link_chars[idx] = len(blocks[idx].text) * (1 - blocks[idx].link_density)
    char_offsets = list(accumulate(non_link_chars, initial=0))

    def has_enough_text(element: Element) -> bool:
        return (
            char_offsets[element.end] - char_offsets[element.first]
            >= _ARTICLE_SHARE * char_offsets[-1]
        )

    headlines = [
        blocks[idx].element for idx in indices if blocks[idx].element.tag == "h1"
    ]
    ancestors = list(
        _ancestors(max(headlines, key=lambda h: h.is_article, default=None))
    )
    for element in ancestors:
        if element.tag == "article" and element.end - element.first > 1:
            return list(filter(element.holds, indices)), True

    # Teasers are also marked as articles, but they lack the headline and contain little text.
    article_indices = [idx for idx in indices if blocks[idx].element.is_article]
    has_headline = any(headline.is_article for headline in headlines)
    if (
        has_headline
        or sum(non_link_chars[idx] for idx in article_indices)
        > _ARTICLE_SHARE * char_offsets[-1]
    ):
        return article_indices, True
    container = next(filter(has_enough_text, ancestors), elements[0])
    return list(filter(container.holds, indices)), False


def _drop_boilerplate(blocks: list[Block], elements: list[Element]) -> list[int]:
    """Propagate element flags to children in place and return non-boilerplate block indices."""
    char_offsets = list(accumulate((len(block.text) for block in blocks), initial=0))
    h1_counts = list(
        accumulate((block.element.tag == "h1" for block in blocks), initial=0)
    )
    for element in elements[1:]:
        # A form or "with-sidebar" around the headline and most text is a wrapper, not boilerplate.
        has_most_text = (
            2 * (char_offsets[element.end] - char_offsets[element.first])
            > char_offsets[-1]
        )
        if (
            has_most_text
            and h1_counts[element.end] > h1_counts[element.first]
            and element.tag in _CONTAINER_TAGS
        ):
            element.is_furniture = False
        element.is_furniture |= element.parent.is_furniture
        element.is_article &= not element.is_furniture
        element.is_article |= element.parent.is_article

    def should_keep(element: Element) -> bool:
        return not element.is_furniture or (element.is_article and element.tag == "h1")

    return [idx for idx, block in enumerate(blocks) if should_keep(block.element)]


def _drop_comment_sections(blocks: list[Block], indices: list[int]) -> list[int]:
    """Filter out headings such as "3 comments" and the remaining blocks in their containers.

    A heading followed by another of equal or higher rank in the same container is treated as
    an article section and kept.
    """
    retained = []
    next_heading = dict.fromkeys(_SUBHEADING_TAGS, len(blocks))
    for idx in reversed(indices):
        retained.append(idx)
        tag, container = blocks[idx].element.tag, blocks[idx].element.parent
        if tag not in next_heading:
            continue
        section_end = min(
            next_idx for rank, next_idx in next_heading.items() if rank <= tag
        )
        if container.holds(section_end) or not _COMMENTS_HEADING_PATTERN.fullmatch(
            blocks[idx].text
        ):
            next_heading[tag] = idx
            continue
        while retained and container.holds(retained[-1]):
            retained.pop()
    return retained[::-1]


def _ancestors(element: Element | None) -> Iterator[Element]:
    while element and (element := element.parent):
        yield element
