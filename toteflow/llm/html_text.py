"""Visible text extraction from HTML pages."""

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# HTML tag groups: non-rendered raw text elements, page boilerplate, and block-level elements.
_HIDDEN_TAGS_PATTERN = "script|style|title"
_BOILERPLATE_TAGS = {"nav", "footer"}
_BLOCK_TAGS = set(
    "article blockquote br dd div dt h1 h2 h3 h4 h5 h6 header hr li main p pre section td th tr".split()
)

_MARKUP_PATTERN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN_TAGS_PATTERN})(?![\w:-]).*?(?:</\1\s*>|\Z)|<(?:[!?]|(/?)([a-z][\w:-]*))[^>]*>?",
    re.IGNORECASE | re.DOTALL,
)


def extract_visible_text(html: Column) -> Column:
    """Strip markup, scripts, navigation and footers, returning one line per block with entities decoded.

    A ``nav`` or ``footer`` element ends at its own closing tag or that of an ancestor. If it is never
    closed, its content is kept so that a missing tag cannot drop the main content. Null input yields an
    empty string, and pages may be any length.
    """

    @arrow_udf("string")
    def extract_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_html_to_text(page or "") for page in pages.to_pylist()], pa.string()
        )

    return extract_text(html)


def _html_to_text(html: str) -> str:
    parts = []
    open_elements = []
    open_counts = Counter()
    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        parts.append(html[position : match.start()])
        position = match.end()
        is_closing = match[2]
        tag_name = (match[3] or "").lower()
        # Skip html and body: their end tags close everything, so they don't indicate where boilerplate ends.
        if tag_name not in ("", "html", "body") and not is_closing:
            open_elements.append((tag_name, len(parts)))
            open_counts[tag_name] += 1
        elif open_counts[tag_name]:
            closed_tag = None
            while closed_tag != tag_name:
                closed_tag, start_index = open_elements.pop()
                open_counts[closed_tag] -= 1
                if closed_tag in _BOILERPLATE_TAGS:
                    parts[start_index:] = ["\n"]
        if tag_name in _BLOCK_TAGS:
            parts.append("\n")
    lines = unescape("".join([*parts, html[position:]])).split("\n")
    return "\n".join(" ".join(words) for line in lines if (words := line.split()))
