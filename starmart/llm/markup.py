"""HTML tokenization into a balanced stream of block-level start tags, end tags and text blocks.

Inline elements are merged into the text. Scripts, styles and comments are skipped. Missing end
tags are inserted and unmatched ones are ignored, so any string can be tokenized.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Token prefix for elements whose markup identifies them as boilerplate.
BOILERPLATE_MARKER = "!"
CLOSE_TOKEN = None

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|[!?][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Inline tags continue a text block. Break tags end one without opening an element.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_BREAK_TAGS = set(
    "area base body col embed head hr html input link meta param source track".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "video".split()
)
_BOILERPLATE_WORDS = (
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disqus footer gdpr header masthead menu modal nav navigation "
    "newsletter notice pager pagination popup promo related replies reply search share sharing "
    "sidebar social sponsor subscribe toolbar widget".split()
)

# Only these keywords mark inline elements as boilerplate: content may be styled as a `comment`.
_ADVERT_WORDS = (
    "ad ads adsbygoogle advert advertisement advertising adverts sponsored".split()
)

# A keyword may have a position prefix and a container suffix, as in `topnav` and `sharebar`.
_BOILERPLATE_NAME = re.compile(
    "(?:bottom|global|left|main|page|right|side|site|top)?"
    f"(?:{'|'.join(_BOILERPLATE_WORDS + _ADVERT_WORDS)})"
    "(?:area|bar|block|box|container|form|links|list|slot|unit|wrap|wrapper)?"
)

# Classes like `has-comments` and `tag-social` describe an element's content or topic, not its role.
_QUALIFIER = re.compile(r"(?<![^\s_-])(?:category|has|no|tag|with|without)[-_A-Z]\S*")


class Block(NamedTuple):
    """Text between block-level tags, with entities decoded and whitespace normalized."""

    number: int
    text: str
    link_chars: int


def tokens(page: str) -> Iterator[str | Block | None]:
    """Yield each `Block`, start tag symbol (tag and name words) and `CLOSE_TOKEN` in document order."""
    parts = _MARKUP.split(page)
    open_tags: list[str] = []
    open_counts: Counter[str] = Counter()
    text_buffer = [parts[0]]
    link_chars = 0
    in_link = False
    sentinel = [None, "/", "html", "", ""]
    parts = iter(parts[1:] + sentinel)
    for position, (_, is_end_tag, tag, raw_attrs, text) in enumerate(
        zip(*[parts] * len(sentinel))
    ):
        tag = tag and tag.lower()
        if tag == "br":
            text_buffer.append(" ")
        elif tag == "a":
            in_link = not is_end_tag and "href" in raw_attrs.lower()
        elif tag and (
            tag not in _INLINE_TAGS
            or open_counts[tag]
            or _is_hidden_or_advert(tag, raw_attrs)
        ):
            if block_text := " ".join(_decode_entities("".join(text_buffer)).split()):
                yield Block(position, block_text, min(link_chars, len(block_text)))
            text_buffer, link_chars = [], 0
            if is_end_tag and open_counts[tag]:
                in_link = False
                for _ in range(_open_tag_depth(open_tags, tag)):
                    open_counts[open_tags.pop()] -= 1
                    yield CLOSE_TOKEN
            elif not is_end_tag and tag not in _BREAK_TAGS:
                tags_to_close = _IMPLIED_END_TAGS.get(
                    tag, () if tag in _INLINE_TAGS else ("p",)
                )
                while open_tags and open_tags[-1] in tags_to_close:
                    open_counts[open_tags.pop()] -= 1
                    yield CLOSE_TOKEN
                if not _is_self_closing(raw_attrs):
                    open_tags.append(tag)
                    open_counts[tag] += 1
                    yield _build_open_tag_symbol(tag, raw_attrs)
        if text:
            text_buffer.append(text)
            link_chars += len(text) * in_link
    yield from [CLOSE_TOKEN] * len(open_tags)


def _decode_entities(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric reference with thousands of digits fails int parsing; treat it as invalid.
        return html.unescape(re.sub(r"&#[0-9]{100,};?", "�", text))


def _is_self_closing(raw_attrs: str) -> bool:
    """Return whether the tag ends with a slash that is not part of an unquoted attribute value."""
    return raw_attrs[-2:].lstrip() in ("/", '"/', "'/")


def _open_tag_depth(open_tags: list[str], tag: str) -> int:
    return next(
        depth for depth, name in enumerate(reversed(open_tags), 1) if name == tag
    )


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }


def _is_hidden(attrs: dict[str, str]) -> bool:
    hidden_by_style = _INVISIBLE.search(attrs.get("style", "")) is not None
    return hidden_by_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"


def _is_hidden_or_advert(tag: str, raw_attrs: str) -> bool:
    """Return whether an inline element contains hidden text or an advert."""
    if not raw_attrs or tag in ("img", "wbr"):
        return False
    attrs = _parse_attributes(raw_attrs)
    return _is_hidden(attrs) or not _extract_name_words(attrs, "class").isdisjoint(
        _ADVERT_WORDS
    )


def _extract_name_words(attrs: dict[str, str], *keys: str) -> set[str]:
    names = _QUALIFIER.sub("", " ".join(attrs.get(key, "") for key in keys))
    return {word.lower() for word in _NAME_WORD.findall(names)}


def _build_open_tag_symbol(tag: str, raw_attrs: str) -> str:
    """Build a start tag's symbol, omitting digits in attribute values as they tend to vary by page."""
    if not raw_attrs:
        return BOILERPLATE_MARKER * (tag in _BOILERPLATE_TAGS) + tag
    attrs = _parse_attributes(raw_attrs)
    if attrs.get("role") in ("article", "main"):
        tag = attrs.pop("role")
    if tag[1:].isdigit():
        # A heading's id is usually a slug of its text, and `header` here does not imply boilerplate.
        words = _extract_name_words(attrs, "class", "role") - {"header"}
    else:
        words = _extract_name_words(attrs, "class", "id", "role")
    has_boilerplate_name = tag in _BOILERPLATE_TAGS or any(
        map(_BOILERPLATE_NAME.fullmatch, words)
    )
    is_boilerplate = has_boilerplate_name or _is_hidden(attrs)
    return BOILERPLATE_MARKER * is_boilerplate + " ".join([tag, *sorted(words)])
