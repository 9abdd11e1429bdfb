"""Extract the main text of web pages using two-pass block classification (based on Pomikálek, 2011).

The first pass classifies each block independently by length, stop word density and link density. This resolves prose
and link lists, but not headings, captions or short paragraphs. The second pass gives those blocks the label of their
nearest classified neighbours, since content and boilerplate both tend to be contiguous.

A block's zone, derived from the markup, adjusts the rules: blocks in menus or adverts are never content, and blocks in
a paragraph or a marked-up article are never rejected for low stop word density alone. Text outside a marked-up article
cannot inherit the article's label, but is kept if it qualifies as prose on its own.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.documents import configure_arrow_batch_size
from nightledger.llm.markup import (
    Block,
    parse_attributes,
    extract_text_blocks,
    tokenize,
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i if in is it its not of on or she that the
    their there they this to was we were which will with would you
    aber als auch auf aus bei das dem den der des die ein eine er es für ich im ist mit nach nicht sich sie und von
    war wie wird zu
    au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se sur un une
    al como con del el las lo los más no para pero por su una y""".split()
)

# Tags, ARIA roles and class/id keywords that indicate boilerplate, and class/id names that indicate the article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav search select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_NAME = re.compile(
    r"(?:article|content|entry|main|post|story)(?: (?:body|content|text))?"
)
# Class/id names containing these words describe the layout or topic, e.g. "has-sidebar" or "category-social".
_MODIFIER_WORDS = frozenset("and category has no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

PAGE = "page"
MAIN = "main"
ARTICLE = "article"
ARTICLE_HEAD = "article head"
FORM = "form"
BOILERPLATE = "boilerplate"
GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass classification. Lengths are in characters and densities are fractions."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.25
    max_link_density_in_article: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS


def main_text(html: Column, thresholds: BlockThresholds = BlockThresholds()) -> Column:
    """Return the page's content blocks in page order, joined by single spaces."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        sources = ((page.as_py() or b"").decode(errors="replace") for page in pages)
        return pa.array(
            (
                " ".join(extract_content_blocks(source, thresholds))
                for source in sources
            ),
            pa.string(),
        )

    return extract(html.cast("binary"))


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the main ``text`` extracted from ``html``, without a shuffle.

    The text is empty if the HTML is null, empty or all boilerplate. Pages are parsed in full, even if very long,
    deeply nested or malformed. Null ids, null URLs and duplicate rows pass through. Empty input produces empty
    output. Other columns are not read.
    """
    configure_arrow_batch_size(pages.sparkSession)
    return pages.select(
        "page_id", "url", main_text(F.col("html"), thresholds).alias("text")
    )


def extract_content_blocks(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> list[str]:
    """Return the text of each block classified as GOOD after both passes."""
    blocks = extract_text_blocks(tokenize(html), _classify_zone, PAGE)
    labels = [_classify_context_free(block, thresholds) for block in blocks]
    for zones in ({ARTICLE, ARTICLE_HEAD}, {MAIN, ARTICLE, ARTICLE_HEAD}):
        if _is_content_in_marked_zones(zones, blocks, labels):
            selected = _select_marked_blocks(zones, blocks, labels)
            selected += _select_unmarked_blocks(
                zones, blocks, sum(len(blocks[i].text) for i in selected), thresholds
            )
            break
    else:
        selected = _classify_by_neighbours(
            blocks, _ensure_seed_block(blocks, labels), beyond=BAD
        )
    return [blocks[i].text for i in sorted(selected)]


def _select_marked_blocks(
    zones: set[str], blocks: list[Block], labels: list[str]
) -> list[int]:
    """Return the indices of content blocks inside ``zones``, assuming a GOOD neighbour at each end."""
    zone_indices = [i for i, block in enumerate(blocks) if block.zone in zones]
    body_indices = [
        i for i in zone_indices if (blocks[i].zone, labels[i]) != (ARTICLE_HEAD, BAD)
    ]
    body_blocks = [blocks[i] for i in body_indices]
    seeded_labels = _ensure_seed_block(body_blocks, [labels[i] for i in body_indices])
    return [
        body_indices[i]
        for i in _classify_by_neighbours(body_blocks, seeded_labels, beyond=GOOD)
    ]


def _select_unmarked_blocks(
    zones: set[str],
    blocks: list[Block],
    marked_length: int,
    thresholds: BlockThresholds,
) -> list[int]:
    """Return the indices of content blocks outside ``zones``, classifying them as unmarked.

    Blocks inside ``zones`` count as BAD neighbours. LIKELY blocks and plain paragraphs with no BAD block between them
    are promoted to GOOD if their combined text qualifies as prose or is longer than ``marked_length``.
    """
    rezoned = [
        block._replace(zone=PAGE) if block.zone == MAIN and MAIN not in zones else block
        for block in blocks
    ]
    labels = [
        BAD if block.zone in zones else _classify_context_free(block, thresholds)
        for block in rezoned
    ]
    runs = [
        list(run)
        for is_bad, run in groupby(range(len(rezoned)), lambda i: labels[i] == BAD)
        if not is_bad
    ]
    for run in runs:
        candidates = [
            i for i in run if labels[i] == LIKELY or _is_plain_paragraph(rezoned[i])
        ]
        text = " ".join(rezoned[i].text for i in candidates)
        if len(text) < thresholds.long_length:
            is_content = len(text) > marked_length and any(
                labels[i] == LIKELY for i in candidates
            )
        else:
            is_content = (
                len(text) > marked_length
                or _stop_word_density(text, thresholds) >= thresholds.high_stop_density
            )
        if is_content:
            for i in candidates:
                labels[i] = GOOD
    return _classify_by_neighbours(rezoned, labels, beyond=BAD)


def _classify_context_free(block: Block, thresholds: BlockThresholds) -> str:
    """Return the block's first-pass label. GOOD and BAD are final; LIKELY and SHORT are provisional."""
    if block.zone in (FORM, BOILERPLATE):
        return BAD
    if block.zone == ARTICLE_HEAD:
        return GOOD if block.tag in _HEADINGS else BAD
    is_marked = block.zone != PAGE
    length = len(block.text)
    if block.link_chars > length * (
        thresholds.max_link_density_in_article
        if is_marked
        else thresholds.max_link_density
    ):
        return BAD
    if not is_marked and "©" in block.text:
        return BAD
    if length < thresholds.short_length:
        return SHORT
    density = _stop_word_density(block.text, thresholds)
    is_prose_like = block.tag == "p" or density >= thresholds.low_stop_density
    if length >= thresholds.long_length and (
        density >= thresholds.high_stop_density or (is_marked and is_prose_like)
    ):
        return GOOD
    return LIKELY if is_marked or is_prose_like else BAD


def _stop_word_density(text: str, thresholds: BlockThresholds) -> float:
    words = text.lower().split()
    return sum(
        word.strip(".,;:!?\"'()") in thresholds.stop_words for word in words
    ) / len(words)


def _is_plain_paragraph(block: Block) -> bool:
    return block.tag == "p" and not block.link_chars


def _ensure_seed_block(blocks: Sequence[Block], labels: list[str]) -> list[str]:
    """Promote the longest LIKELY block to GOOD if there is no GOOD block."""
    if GOOD in labels or LIKELY not in labels:
        return labels
    seed_idx = max(
        range(len(labels)), key=lambda i: (labels[i] == LIKELY, len(blocks[i].text))
    )
    return [*labels[:seed_idx], GOOD, *labels[seed_idx + 1 :]]


def _classify_by_neighbours(
    blocks: Sequence[Block], labels: list[str], beyond: str
) -> list[int]:
    """Run the second pass and return the indices of GOOD blocks. ``beyond`` is the label assumed past either end.

    A provisional block becomes GOOD between two GOOD blocks and BAD between two BAD blocks. At the edge of a GOOD run,
    it becomes GOOD if it is LIKELY, a paragraph without links, a heading preceding the run, or in a marked-up article.
    """

    def find_preceding_labels(labels: Iterable[str]) -> list[str]:
        return list(
            accumulate(
                labels, lambda acc, x: x if x in (GOOD, BAD) else acc, initial=beyond
            )
        )[:-1]

    def zip_neighbours(labels: list[str]) -> Iterable[tuple[str, str, str]]:
        return zip(
            find_preceding_labels(labels),
            labels,
            reversed(find_preceding_labels(reversed(labels))),
        )

    labels = [
        label if label != LIKELY else GOOD if GOOD in (a, b) else BAD
        for a, label, b in zip_neighbours(labels)
    ]

    def should_promote(block: Block, prev_label: str, next_label: str) -> bool:
        if block.zone != PAGE or _is_plain_paragraph(block):
            return GOOD in (prev_label, next_label)
        return next_label == GOOD and (prev_label == GOOD or block.tag in _HEADINGS)

    return [
        i
        for i, (prev_label, label, next_label) in enumerate(zip_neighbours(labels))
        if label == GOOD
        or (label == SHORT and should_promote(blocks[i], prev_label, next_label))
    ]


def _is_content_in_marked_zones(
    zones: set[str], blocks: list[Block], labels: list[str]
) -> bool:
    """Check whether ``zones`` hold the main content. They count as teasers if 80% or more of the prose is outside."""
    inside = sum(
        len(block.text)
        for block, label in zip(blocks, labels)
        if block.zone in zones and label != BAD
    )
    outside = sum(
        len(block.text)
        for block, label in zip(blocks, labels)
        if block.zone not in zones and label == GOOD
    )
    return 4 * inside > outside


def _classify_zone(outer: str, tag: str, source: str) -> str:
    if tag == "main":
        return ARTICLE if outer == ARTICLE else MAIN
    if outer == BOILERPLATE or tag in _BOILERPLATE_TAGS:
        return BOILERPLATE
    if tag in ("html", "body") or (
        not source and tag not in ("article", "form", "header")
    ):
        return outer

    attributes = parse_attributes(source)
    names = [
        _NAME_WORD.findall(name)
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    ]
    names = [[word.lower() for word in name] for name in names]
    words = {
        word for name in names if _MODIFIER_WORDS.isdisjoint(name) for word in name
    }
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    if (
        is_hidden
        or attributes.get("role") in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return BOILERPLATE
    if tag == "header" or "header" in words:
        return ARTICLE_HEAD if outer in (ARTICLE, ARTICLE_HEAD) else BOILERPLATE
    if tag == "form":
        return FORM
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        # Following the HTML standard, treat a nested article as a comment on the outer article.
        return BOILERPLATE if tag == "article" and outer == ARTICLE else ARTICLE
    is_main = attributes.get("role") == "main" or any(
        _ARTICLE_NAME.fullmatch(" ".join(name)) for name in names
    )
    return MAIN if is_main and outer in (PAGE, FORM) else outer
