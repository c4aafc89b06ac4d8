"""HTML text extraction. Malformed markup may produce unexpected text, but never raises.

Spark SQL cannot parse nested elements or decode character references, so these helpers run in
Python. Each page is processed once, as part of an Arrow batch.
"""

import html
import re
from itertools import batched

from townwire.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Page layout elements and inline formatting elements.
BOILERPLATE_ELEMENTS = "head|nav|header|footer|aside"
INLINE_ELEMENTS = "a|b|i|em|strong|span"

_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII
_TAG_NAME_END = r"(?=[\s/>])"
# Matches the rest of a tag. Quoted attribute values may contain angle brackets.
_TAG_REMAINDER = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""

_ANY_TAG = re.compile(rf"<[a-z/!?]{_TAG_REMAINDER}", _FLAGS)
_ARTICLE_TAG = re.compile(rf"<(/?)article{_TAG_NAME_END}{_TAG_REMAINDER}", _FLAGS)
_BLOCK_TAG = re.compile(
    rf"<(?!/?(?:{INLINE_ELEMENTS}|br){_TAG_NAME_END})[a-z/!?]{_TAG_REMAINDER}", _FLAGS
)
_BOILERPLATE_TAG = re.compile(
    rf"<(/?)({BOILERPLATE_ELEMENTS}|body){_TAG_NAME_END}{_TAG_REMAINDER}", _FLAGS
)
_INLINE_TAG = re.compile(
    rf"</?(?:{INLINE_ELEMENTS}){_TAG_NAME_END}{_TAG_REMAINDER}", _FLAGS
)
_INVISIBLE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style){_TAG_NAME_END}.*?(?:</\1\s*>|\Z))", _FLAGS
)
_LINK = re.compile(rf"<a{_TAG_NAME_END}.*?(?:</a\s*>|\Z)", _FLAGS)
# Other tags are consumed whole without capturing, so a <p> inside an attribute is not matched.
_PARAGRAPH = re.compile(
    rf"<(?:p{_TAG_NAME_END}{_TAG_REMAINDER}((?:[^<]++|<(?!/?p{_TAG_NAME_END})(?:[a-z]{_TAG_REMAINDER})?)*+)|[a-z]{_TAG_REMAINDER})",
    _FLAGS,
)
# A number this long is not a valid code point and may exceed Python's integer parsing limit.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")


def strip_invisible_markup(markup: str) -> str:
    """Remove comments, scripts and styles, whose contents must not be parsed as tags."""
    return _INVISIBLE.sub("", markup)


def strip_boilerplate(markup: str) -> str:
    """Remove head, nav, header, footer and aside elements from visible markup, at any depth."""
    prefix, *parts = _BOILERPLATE_TAG.split(markup)
    fragments, depth = [prefix], 0
    for closing_slash, tag_name, content in batched(parts, 3):
        if tag_name.lower() == "body":
            # A body tag implicitly closes any open element, such as a head with no end tag.
            depth, content = 0, f" {content}"
        else:
            depth = max(depth - 1, 0) if closing_slash else depth + 1
        if depth == 0:
            fragments.append(content)
    return "".join(fragments)


def extract_first_article(markup: str) -> str:
    """Return the inner HTML of the first ``article``, including nested ones, or ``''`` if none."""
    start_offsets = []
    for tag in _ARTICLE_TAG.finditer(markup):
        if not tag[1]:
            start_offsets.append(tag.end())
        elif len(start_offsets) == 1:
            return markup[start_offsets[0] : tag.start()]
        elif start_offsets:
            start_offsets.pop()
    return markup[start_offsets[0] :] if start_offsets else ""


def tidy_text(markup: str) -> str:
    """Remove tags, decode character references, and collapse and trim whitespace."""
    if "<" in markup:
        markup = _ANY_TAG.sub(" ", _INLINE_TAG.sub("", markup))
    if "&" in markup:
        markup = html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", markup))
    return " ".join(markup.split())


def article_text(markup: str) -> str:
    """Return the cleaned text of the first article's non-empty ``p`` elements, one per line.

    An unclosed paragraph ends where the next one starts.
    """
    return "\n".join(
        filter(None, map(tidy_text, _PARAGRAPH.findall(extract_first_article(markup))))
    )


def extract_text_blocks(markup: str) -> list[tuple[str, float]]:
    """Split on block-level tags and return each non-empty block's cleaned text and link density."""
    blocks = filter(None, _BLOCK_TAG.split(markup))
    return [
        (text, 1 - len(_LINK.sub("", block)) / len(block))
        for block in blocks
        if (text := tidy_text(block))
    ]
