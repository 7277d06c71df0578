"""Extract the main text of web pages by scoring their DOM trees.

Boilerplate is removed first. Each remaining paragraph is scored by its length and comma count, and the score
propagates to its ancestors with decreasing weight. A container's score is then discounted by its link density.
The highest-scoring container is selected, along with siblings that appear to belong to the same article.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql_text import quoted
from fitloom.llm.corpus import sanitize_text
from fitloom.llm.html_blocks import HEADINGS, PAGE_TAGS, Element, Page, parse_page
from fitloom.llm.html_furniture import (
    CONTENT_WORDS,
    Block,
    extract_content_blocks,
    is_article,
    is_main,
    get_class_and_id_words,
)
from fitloom.llm.words import split_batches
from fitloom.workspace import spread

# Paragraph-level elements and their groupings, which are never treated as an article container.
PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure header hgroup li ol p pre summary ul".split()
)

FULL_PARAGRAPH_CHARS = 25
CHARS_PER_POINT = 100
MAX_LENGTH_POINTS = 3
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 1.5
SIBLING_SCORE_RATIO = 0.2
ALTERNATIVE_SCORE_RATIO = 0.75
STRONG_SCORE = 10
STANDALONE_PARAGRAPH_CHARS = 80
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.7


def _score_text(text: str) -> float:
    if len(text) < FULL_PARAGRAPH_CHARS:
        return (len(text) / FULL_PARAGRAPH_CHARS) ** 2
    return (
        1
        + sum(map(text.count, ",，、،"))
        + min(len(text) / CHARS_PER_POINT, MAX_LENGTH_POINTS)
    )


def _is_headline(block: Block) -> bool:
    return block.box.tag == "h1" and not block.link_chars


def _element_signature(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _markup_weight(element: Element) -> float:
    """Return a score multiplier for how strongly an element's markup suggests it is the article."""
    if element.tag in PAGE_TAGS:
        return 1 / ARTICLE_BONUS
    return (
        ARTICLE_BONUS
        if is_article(element) or get_class_and_id_words(element) & CONTENT_WORDS
        else 1
    )


class _ScoredPage:
    """A page's content blocks, with the score and link density of their enclosing elements."""

    def __init__(self, page: Page) -> None:
        self.page = page
        self.blocks = extract_content_blocks(page)
        self.chars = page.roll_up(
            ((block.box, len(block.text)) for block in self.blocks)
        )
        self.link_chars = page.roll_up(
            ((block.box, block.link_chars) for block in self.blocks)
        )

        containers = {None: None}
        for element in page.elements:
            is_container = element.box is element and element.tag not in PARAGRAPH_TAGS
            containers[element] = (
                element if is_container else containers[element.parent]
            )
        self.scores = Counter()
        for block in self.blocks:
            # Treat a container that holds only this block as a paragraph.
            is_only_block = block.box.tag in ("div", "td", "th") and self.chars[
                block.box
            ] == len(block.text)
            ancestor = containers[block.box.parent if is_only_block else block.box]
            score = _score_text(block.text)
            for weight in ANCESTOR_WEIGHTS:
                if ancestor:
                    self.scores[ancestor] += weight * score
                    ancestor = containers[ancestor.parent]
        for element in self.scores:
            self.scores[element] *= (1 - self.link_density(element)) * _markup_weight(
                element
            )

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def is_menu(self, element: Element) -> bool:
        is_list_like = element.tag in ("div", "dl", "ol", "section", "table", "ul")
        return is_list_like and self.link_density(element) > MENU_LINK_DENSITY

    def scores_enough(self, sibling: Element, best: Element, best_score: float) -> bool:
        """Return whether a sibling meets the score threshold, which is stricter at top level or if its markup differs."""
        score = self.scores[sibling]
        is_similar = (
            _element_signature(sibling) == _element_signature(best)
            and best.parent is not None
            and best.parent.tag not in PAGE_TAGS
        )
        has_high_score = score >= min(
            STRONG_SCORE, ALTERNATIVE_SCORE_RATIO * best_score
        )
        return score >= SIBLING_SCORE_RATIO * best_score and (
            is_similar or has_high_score
        )

    def is_twin(self, sibling: Element, element: Element) -> bool:
        """Return whether a sibling is prose with the same tag and class. Only sections can match without a class."""
        is_distinctive = element.tag == "section" or "class" in element.attributes
        is_match = (
            is_distinctive
            and _element_signature(sibling) == _element_signature(element)
            and sibling is not element
        )
        return is_match and self.link_density(sibling) < PROSE_LINK_DENSITY

    def is_loose_prose(self, element: Element) -> bool:
        """Return whether an element is a heading or paragraph, excluding short paragraphs directly under ``body``."""
        is_short = (
            element.tag not in HEADINGS
            and self.chars[element] < STANDALONE_PARAGRAPH_CHARS
        )
        if element.tag not in PARAGRAPH_TAGS or (
            is_short and element.parent.tag == "body"
        ):
            return "header" in get_class_and_id_words(element)
        return self.link_density(element) < PROSE_LINK_DENSITY

    def contenders(self) -> list[Element]:
        """Return the candidate containers, restricted to the article region if the markup declares one.

        The region is an ``article`` element with a headline, or else the main landmark, and must have a full paragraph.
        """
        headline_counts = self.page.roll_up(
            (block.box, 1) for block in self.blocks if _is_headline(block)
        )
        long_blocks = (
            block for block in self.blocks if len(block.text) >= FULL_PARAGRAPH_CHARS
        )
        paragraph_counts = self.page.roll_up(
            (block.box, 1) for block in long_blocks if block.box.tag not in HEADINGS
        )
        prose_elements = [
            element for element in self.page.elements if paragraph_counts[element]
        ]
        articles = [
            element
            for element in prose_elements
            if element.tag == "article" and headline_counts[element]
        ]
        article_region = set(articles or filter(is_main, prose_elements))
        for element in self.page.elements:
            if element.parent in article_region:
                article_region.add(element)
        return [
            element for element in self.scores if element in article_region
        ] or list(self.scores)

    def detached_headline(self, selected: set[Element]) -> list[Block]:
        """Return the headline just before the selection if they share a container and it has no leading heading."""
        start = next(
            (index for index, block in enumerate(self.blocks) if block.box in selected),
            0,
        )
        if (
            not start
            or self.blocks[start].box.tag in HEADINGS
            or not _is_headline(previous := self.blocks[start - 1])
        ):
            return []
        common_ancestors = set(previous.box.ancestry()).intersection(
            self.blocks[start].box.ancestry()
        )
        return (
            [previous]
            if any(element.tag not in PAGE_TAGS for element in common_ancestors)
            else []
        )

    def chosen(self) -> set[Element]:
        """Return the best container and its qualifying siblings, or its enclosing ``article`` element if it has one.

        If the selection covers all of its parent's text, the parent may be one of several article sections. Its
        siblings are then considered too, but only if one matches its markup or its own parent is marked as the article.
        """
        best = max(self.contenders(), key=self.scores.get, default=None)
        best_score = self.scores[best]
        if best_score <= 0:
            return set()
        if article := next(
            (element for element in best.ancestry() if element.tag == "article"), None
        ):
            return {article}
        while (
            not is_main(best)
            and best.parent
            and self.chars[best.parent] == self.chars[best]
        ):
            best = best.parent
        if is_main(best):
            return {best}
        best_score = min(best_score, self.scores[best] or best_score)

        children = self.page.children()
        selected = {
            sibling
            for sibling in children[best.parent]
            if self.scores_enough(sibling, best, best_score)
        }
        for ancestor in best.ancestry():
            siblings = children[ancestor.parent]
            matching_siblings = [
                sibling for sibling in siblings if self.is_twin(sibling, ancestor)
            ]
            selected.update([ancestor, *matching_siblings])
            if (
                ancestor is best
                or matching_siblings
                or (ancestor.parent and is_article(ancestor.parent))
            ):
                selected.update(filter(self.is_loose_prose, siblings))
            if (
                sum(self.chars[sibling] for sibling in siblings if sibling in selected)
                < self.chars[ancestor.parent]
            ):
                break
        return selected


def main_text(source: str) -> str:
    """Return a page's article text, one block per line in document order, excluding link lists."""
    scored_page = _ScoredPage(parse_page(source))
    selected = scored_page.chosen()
    for element in scored_page.page.elements:
        if element.parent in selected and not scored_page.is_menu(element):
            selected.add(element)
    blocks = scored_page.detached_headline(selected) + [
        block for block in scored_page.blocks if block.box in selected
    ]
    return "\n".join(block.text for block in blocks)


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text``, the extracted article. All other columns pass through.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    A null page, or one without an article, yields an empty string. Rows are processed independently, so duplicate
    rows and nulls in other columns are preserved. An existing ``text`` column is overwritten.
    """
    passthrough_struct = F.struct(
        *map(quoted, pages_df.drop("html", "text").columns)
    ).alias("carried")

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.set_column(
                1,
                "text",
                pa.array(map(main_text, batch["text"].to_pylist()), batch["text"].type),
            )

    input_df = spread(
        pages_df.select(passthrough_struct, sanitize_text("html").alias("text"))
    )
    return input_df.mapInArrow(extract_partition, input_df.schema).select(
        "carried.*", "text"
    )
