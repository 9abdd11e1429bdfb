"""Parse real-world HTML, including malformed markup, in linear time."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from html import unescape
from typing import Any, NamedTuple

# Block-level elements, void elements, and elements implicitly closed by the next opening tag of the same name.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_AUTO_CLOSING_TAGS = frozenset("a dd dt li option td th tr".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z/!?]))++)
    | <(?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s/>]){_ATTRIBUTES}>
      (?P<content>(?:[^<]++|<(?!/(?P=raw)[\s/>]))*+)[^>]*+>?
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <!--(?:-?>|.*?(?:-->|\Z))
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

TEXT, OPEN, CLOSE, RAW = range(4)
Token = tuple[int, str, str]


class Block(NamedTuple):
    """Text between block-level tags, with its enclosing tag, link character count and zone."""

    text: str
    tag: str
    link_chars: int
    zone: Any


def tokenize(html: str) -> Iterator[Token]:
    """Yield ``(kind, tag, value)`` tokens: TEXT, an OPEN tag with its attributes, a CLOSE tag, or a RAW element.

    Raw text elements, such as ``script`` and ``title``, are yielded with their unparsed content. Comments are skipped.
    """
    for match in _TOKEN.finditer(html):
        text, raw_tag, content, slash, tag, attributes = match.groups()
        if text:
            yield TEXT, "", text
        elif tag:
            yield CLOSE if slash else OPEN, tag.lower(), attributes
        elif raw_tag:
            yield RAW, raw_tag.lower(), content


def decode(text: str) -> str:
    """Unescape HTML character references, first truncating numeric references too long to be a code point."""
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def parse_attributes(source: str) -> dict[str, str]:
    """Return an opening tag's decoded attributes by lowercase name, keeping the first value of any duplicate."""
    return {
        name.lower(): decode("".join(values))
        for name, *values in reversed(_ATTRIBUTE.findall(source))
    }


def extract_text_blocks(
    tokens: Iterable[Token],
    classify_zone: Callable[[Any, str, str], Any] = lambda *_: None,
    root_zone: Any = None,
) -> list[Block]:
    """Return the non-empty text blocks in page order, decoded and with whitespace trimmed and collapsed.

    ``classify_zone(outer_zone, tag, attributes)`` returns an element's page zone. A zone change ends the current block.
    """
    blocks, text_buffer, link_chars = [], [], 0
    stack, open_tags = [("", "", root_zone)], Counter()

    def flush_block() -> None:
        nonlocal link_chars
        if text_buffer and (text := " ".join("".join(text_buffer).split())):
            _, block_tag, zone = stack[-1]
            blocks.append(Block(text, block_tag, link_chars, zone))
        text_buffer.clear()
        link_chars = 0

    def close_element(tag: str) -> None:
        remaining = open_tags[tag] - 1
        while open_tags[tag] > remaining:
            if stack[-1][0] in BLOCK_TAGS or stack[-1][2] != stack[-2][2]:
                flush_block()
            open_tags[stack.pop()[0]] -= 1

    for kind, tag, value in tokens:
        if kind == TEXT:
            text_buffer.append(text := decode(value))
            link_chars += len(text.strip()) if open_tags["a"] else 0
        elif tag == "br":
            text_buffer.append(" ")
        elif tag in BLOCK_TAGS:
            flush_block()
        if kind == CLOSE and open_tags[tag]:
            close_element(tag)
        elif (
            kind == OPEN
            and tag not in _VOID_TAGS
            and not (tag == "svg" and value.endswith("/"))
        ):
            if tag in BLOCK_TAGS and open_tags["p"]:
                close_element("p")
            if tag in _AUTO_CLOSING_TAGS and tag in stack[-1][:2]:
                close_element(tag)
            _, block_tag, outer_zone = stack[-1]
            if (zone := classify_zone(outer_zone, tag, value)) != outer_zone:
                flush_block()
            stack.append((tag, tag if tag in BLOCK_TAGS else block_tag, zone))
            open_tags[tag] += 1
    flush_block()
    return blocks
