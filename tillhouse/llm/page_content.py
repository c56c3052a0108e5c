"""Extract the title, metadata, links and plain text from a web page in linear time, even for malformed HTML."""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements that start a new line of text, and the URL attribute of each element that links to another resource.
BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br caption dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr li main nav ol option p pre section table td th title tr ul""".split()
)
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

_TAG_BODY = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^<>]*+>"
    rf"|(script|style)(?![\w-])({_TAG_BODY})>.*?(?:</\1\s*+>|\Z)"
    rf"|(/?[a-z][\w:-]*+)({_TAG_BODY})>)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


@dataclass
class PageContent:
    """Content extracted from a page. ``text`` has one line per block and excludes scripts, styles and comments."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def _unescape_html(text: str) -> str:
    """Decode HTML character references, truncating decimal references to eight significant digits.

    Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
    """
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(tag_body: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_html("".join(value))
        for name, *value in _ATTRIBUTE.findall(tag_body)
    }


def _normalize_text(fragments: list[str]) -> str:
    return " ".join(_unescape_html("".join(fragments)).split())


def parse_page(html: str) -> PageContent:
    """Parse an HTML page in a single pass over its tags."""
    page = PageContent()
    leading_text, *tokens = _MARKUP.split(html)
    fragments = [leading_text]
    line_starts = [0]
    anchor_start = None
    for raw_text_tag, raw_text_attrs, tag, attrs, trailing_text in zip(
        *[iter(tokens)] * 5
    ):
        element = (tag or raw_text_tag or "").lower()
        if element.lstrip("/") in BLOCK_ELEMENTS:
            line_starts.append(len(fragments))
            if element == "title" and page.title is None:
                page.title = _normalize_text([trailing_text])
        elif element == "meta":
            page.metas.append(_parse_attributes(attrs))
        elif element in LINK_ATTRIBUTES:
            attribute = LINK_ATTRIBUTES[element]
            if url := _parse_attributes(attrs or raw_text_attrs or "").get(attribute):
                page.links.append(
                    {"path": f"{element.upper()}@/{attribute}", "url": url}
                )
                if element == "a":
                    anchor = page.links[-1]
                    anchor_start = len(fragments)
        elif element == "/a" and anchor_start is not None:
            anchor["text"], anchor_start = (
                _normalize_text(fragments[anchor_start:]),
                None,
            )
        if trailing_text:
            fragments.append(trailing_text)
    lines = (
        _normalize_text(fragments[start:end])
        for start, end in zip(line_starts, [*line_starts[1:], None])
        if start != end
    )
    page.text = "\n".join(filter(None, lines))
    return page
