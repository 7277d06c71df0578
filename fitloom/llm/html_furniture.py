"""Remove HTML boilerplate: elements marked as non-content, and unmarked lists of comments or teasers."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import accumulate, compress, count, groupby, pairwise, takewhile
from typing import NamedTuple

from fitloom.llm.html_blocks import HEADINGS, PAGE_TAGS, Element, Page, TextRun

# Tags, ARIA roles and class/id keywords that mark boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adslot advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies copyright disclaimer disqus foot footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Markers of boilerplate that contains article-like text other than the main article.
NON_ARTICLE_MARKERS = frozenset(
    "aside comment commentlist comments recommended related replies sponsored".split()
)
# Captions that introduce comments, ads or teasers, in English, German, French and Spanish.
BOILERPLATE_CAPTION = re.compile(
    r"(?:(?:\d+|no|one|reader) )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|\d+ (?:replies|responses)|leave a (?:comment|reply)"
    r"|advertisement|sponsored(?: content| links)?|anzeige|publicité|publicidad"
    r"|related (?:articles|posts|stories)|you (?:may|might) also like|share this(?: article| post)?:?",
    re.IGNORECASE,
)
# Class/id keywords that mark the article, followed by those that are only a weak signal.
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = frozenset("body content main text".split())
# Class names with these prefixes describe an element's state or topic, e.g. "has-sidebar" or "tag-social".
DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
MAX_LABEL_CHARS = 60
LINK_SEPARATORS = frozenset("|·•»›>/")
SENTENCE_ENDS = tuple('.!?…。"”»')


class Block(NamedTuple):
    """One line of content, with its block-level element and the number of characters inside links."""

    box: Element
    text: str
    link_chars: int


def get_class_and_id_words(element: Element) -> set[str]:
    """Return the words in an element's class names and id. Heading ids are skipped, as they only repeat the text."""
    element_id = "" if element.tag in HEADINGS else element.attributes.get("id", "")
    names = f"{element.attributes.get('class', '')} {element_id}".split()
    return {
        word
        for name in names
        if not name.startswith(DESCRIPTIVE_PREFIXES)
        for word in re.findall("[a-z]+", name)
    }


def is_main(element: Element) -> bool:
    """Whether an element is the page's main landmark."""
    attributes = element.attributes
    return (
        element.tag == "main"
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "article-body"
    )


def is_article(element: Element) -> bool:
    """Return whether an element's tag, role, class or id marks it as the article."""
    has_article_word = (
        element.tag != "body"
        and element.attributes
        and get_class_and_id_words(element) & ARTICLE_WORDS
    )
    return bool(element.tag == "article" or has_article_word or is_main(element))


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    style = attributes.get("style", "").replace(" ", "")
    hidden_by_style = "display:none" in style or "visibility:hidden" in style
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _get_boilerplate_markers(element: Element) -> set[str]:
    """Return the tag, role, ARIA label and class/id keywords that mark an element as boilerplate."""
    markers = {element.tag} & BOILERPLATE_TAGS
    if attributes := element.attributes:
        markers |= ({attributes.get("role")} & BOILERPLATE_ROLES) | (
            get_class_and_id_words(element) & BOILERPLATE_WORDS
        )
        markers.update(
            filter(BOILERPLATE_CAPTION.fullmatch, [attributes.get("aria-label", "")])
        )
    return markers


def _find_marked_elements(page: Page) -> dict[Element, set[str]]:
    """Map each element marked as boilerplate to its markers.

    Markers are ignored on elements that contain the main landmark, inside code blocks, and on an article's own
    header (one inside the article or directly before its first paragraph).
    """
    main_counts = page.roll_up(
        (element, 1) for element in page.elements if is_main(element)
    )
    leading_headers = {
        element
        for parent, children in page.children().items()
        if parent and parent.tag not in PAGE_TAGS
        for element, next_sibling in pairwise(children)
        if element.tag == "header" and next_sibling.tag == "p"
    }
    marked, in_article, in_code = {}, set(), set()
    for element in page.elements:
        if element.parent in in_article or is_article(element):
            in_article.add(element)
        if element.parent in in_code or element.tag in ("code", "pre"):
            in_code.add(element)
        elif markers := _get_boilerplate_markers(element):
            is_article_header = markers == {"header"} and (
                element in in_article or element in leading_headers
            )
            if not (
                is_article_header or main_counts[element] or element.tag in PAGE_TAGS
            ):
                marked[element] = markers
    return marked


def _find_article_wrappers(page: Page, marked: dict[Element, set[str]]) -> set[Element]:
    """Return the elements whose markers are ignored because they wrap the article, e.g. "content-sidebar-wrap".

    A marked element's *region* is its subtree, excluding other marked elements. A region contains the article if it
    has a title, multiple paragraphs and more prose than the unmarked part of the page. If the unmarked part also has
    a title and a paragraph, the region needs an ``h1`` and more than half of the page's prose.
    """
    region_of = {None: None}
    with_title = set()
    with_h1 = set()
    in_article = set()
    non_article = set()
    paragraph_counts = Counter()
    for element in page.elements:
        region = region_of[element] = (
            element if element in marked else region_of[element.parent]
        )
        if element.parent in non_article or NON_ARTICLE_MARKERS.intersection(
            marked.get(element, ())
        ):
            non_article.add(element)
        elif element not in marked and (
            element.parent in in_article or is_article(element)
        ):
            in_article.add(element)
        if element.tag == "h1":
            with_h1.add(region)
        if element.tag == "h1" or (element.tag in HEADINGS and element in in_article):
            with_title.add(region)
        paragraph_counts[region] += element.tag == "p"

    prose_chars = Counter()
    for run in (
        run for block in page.blocks for run in block if not run.element.in_link
    ):
        prose_chars[region_of[run.element]] += len(run.text)
    eligible, threshold = (
        (with_h1, prose_chars.total() / 2)
        if None in with_title and paragraph_counts[None]
        else (with_title, prose_chars[None])
    )
    candidates = (
        region
        for region in marked
        if region in eligible
        and paragraph_counts[region] > 1
        and prose_chars[region] > threshold
    )
    best = max(candidates, key=prose_chars.get, default=None)
    return set(best.ancestry()) if best else set()


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements that are hidden or marked as boilerplate, including their descendants.

    A nested ``article`` element that follows a paragraph of the outer article is treated as a comment and included.
    """
    marked = _find_marked_elements(page)
    excluded = marked.keys() - _find_article_wrappers(page, marked)
    boilerplate = set()
    article_of = {None: None}
    articles_with_paragraphs = set()
    for element in page.elements:
        outer_article = article_of[element.parent]
        article_of[element] = element if element.tag == "article" else outer_article
        is_comment = (
            element.tag == "article" and outer_article in articles_with_paragraphs
        )
        if (
            element.parent in boilerplate
            or element in excluded
            or is_comment
            or _is_hidden(element)
        ):
            boilerplate.add(element)
        elif element.tag == "p" and outer_article:
            articles_with_paragraphs.add(outer_article)
    return boilerplate


def _is_label(block: Block) -> bool:
    """Return whether a block looks like a byline, a linked title or a "Reply" button."""
    if block.box.tag in HEADINGS:
        return 2 * block.link_chars > len(block.text)
    is_phrase = len(block.text) <= MAX_LABEL_CHARS and not block.text.endswith(
        SENTENCE_ENDS
    )
    return is_phrase and block.box.tag not in ("figcaption", "pre", "td", "th")


def _first_block_indices(
    indexed_blocks: Iterable[tuple[int, Block]],
) -> dict[Element, int]:
    """Map each element that contains any of these blocks to the index of the first one encountered."""
    first_index = {}
    for index, block in indexed_blocks:
        for ancestor in takewhile(
            lambda element: element not in first_index, block.box.ancestry()
        ):
            first_index[ancestor] = index
    return first_index


def _drop_listings(page: Page, blocks: list[Block]) -> list[Block]:
    """Leave out unmarked comments and teasers: boxes of one build, side by side, that all start or end with a label.

    They count as such only outside the ``article`` element, and after both the headline and the first long sentence.
    """
    first_index = _first_block_indices(enumerate(blocks))
    last_index = _first_block_indices(reversed(list(enumerate(blocks))))
    is_prose = (
        len(block.text) > MAX_LABEL_CHARS and block.text.endswith(SENTENCE_ENDS)
        for block in blocks
    )
    prose_start = next(compress(count(), is_prose), len(blocks))
    headline_index = next(
        compress(count(), (block.box.tag == "h1" for block in blocks)), 0
    )

    sibling_groups = defaultdict(list)
    children = page.children()
    in_article = set()
    for element in page.elements:
        if element.parent in in_article or element.tag == "article":
            in_article.add(element)
        if (
            element in first_index
            and element.tag in ("article", "div", "li")
            and element.parent not in in_article
        ):
            child_tags = tuple(
                tag for tag, _ in groupby(child.tag for child in children[element])
            )
            sibling_groups[
                element.parent, element.tag, element.attributes.get("class"), child_tags
            ].append(element)

    def is_listing_item(element: Element) -> bool:
        start = first_index[element]
        end = last_index[element]
        return max(prose_start, headline_index) < start < end and (
            _is_label(blocks[start]) or _is_label(blocks[end])
        )

    listings = [
        items
        for items in sibling_groups.values()
        if len(items) > 1 and all(map(is_listing_item, items))
    ]
    listing_indices = {
        index
        for items in listings
        for item in items
        for index in range(first_index[item], last_index[item] + 1)
    }
    return [block for index, block in enumerate(blocks) if index not in listing_indices]


def _drop_captioned_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop containers that start with a caption such as "3 comments", and any trailing copyright line."""
    if blocks and blocks[-1].text.startswith("©") and blocks[-1].box.tag == "div":
        blocks = blocks[:-1]
    caption_indices = {
        index
        for index, (element, text, _) in enumerate(blocks)
        if index
        and element.tag not in ("dt", "h1", "li", "td", "th")
        and BOILERPLATE_CAPTION.fullmatch(text)
    }
    if not caption_indices:
        return blocks
    first_index = _first_block_indices(enumerate(blocks))
    last_index = _first_block_indices(reversed(list(enumerate(blocks))))
    span_ends = [-1] * len(blocks)
    for element, start in first_index.items():
        if start in caption_indices:
            span_ends[start] = max(span_ends[start], last_index[element])
    return [
        block
        for (index, block), end in zip(enumerate(blocks), accumulate(span_ends, max))
        if index > end
    ]


def _is_row_of_links(runs: list[TextRun]) -> bool:
    """Return whether a block consists only of links and separators, e.g. "Previous | Next"."""
    if not any(run.element.in_link for run in runs):
        return False
    non_link_chars = set(
        "".join("".join(run.text.split()) for run in runs if not run.element.in_link)
    )
    return bool(non_link_chars) and non_link_chars <= LINK_SEPARATORS


def extract_content_blocks(page: Page) -> list[Block]:
    """Return the page's blocks with boilerplate removed and whitespace collapsed."""
    boilerplate = _find_boilerplate(page)
    blocks = []
    for block in page.blocks:
        runs = [run for run in block if run.element not in boilerplate]
        if (
            text := " ".join("".join(run.text for run in runs).split())
        ) and not _is_row_of_links(runs):
            link_chars = sum(
                len(" ".join(run.text.split())) for run in runs if run.element.in_link
            )
            blocks.append(Block(runs[0].element.box, text, link_chars))
    return _drop_listings(page, _drop_captioned_boilerplate(blocks))
