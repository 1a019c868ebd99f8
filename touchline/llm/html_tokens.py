"""Tokenize an HTML page into tags and text nodes, each with a kind that determines its weight.

A kind combines the token's form with the zone that :mod:`page_outline` assigns to its element.
"""

import html
import re
from dataclasses import dataclass

from touchline.llm.page_outline import (
    ARTICLE,
    BLOCK_TYPES,
    FURNITURE,
    INSERT,
    LONG_TEXT,
    MAIN,
    OUTSIDE,
    PLAIN,
    OutlineBuilder,
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
      | <[!?][^>]*+>?
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True)
class Token:
    """An HTML tag (with empty ``text``) or a text node. ``block`` is the index of its text block in the page."""

    zone: str
    form: str
    block: int
    text: str = ""
    words: int = 0

    @property
    def kind(self) -> str:
        """The lookup key for the token's weight."""
        return f"{self.zone} {self.form}"


def _refine_token_kinds(tokens: list[Token]) -> list[Token]:
    """Reclassify tokens by context: tags around links, boilerplate after text, and tokens outside the marked content."""
    for side, ordered_tokens in (("end", tokens), ("start", reversed(tokens))):
        is_linked = False
        for token in ordered_tokens:
            if token.words:
                is_linked = token.form == "linked words"
            elif is_linked and token.form.endswith(side):
                token.form = f"linked {token.form}"
    has_main_content = any(
        token.words and token.zone in (ARTICLE, MAIN) for token in tokens
    )
    follows_text = False
    for token in tokens:
        if token.zone == PLAIN and has_main_content:
            token.zone = OUTSIDE
        elif token.zone == PLAIN and not token.text.isspace():
            follows_text = bool(token.words) or "box" not in token.form
        elif token.zone == FURNITURE and follows_text:
            token.zone = INSERT
    return tokens


def tokenize(page: str) -> list[Token]:
    """Split a page into tags and decoded text nodes, skipping comments, scripts, styles and the title."""
    raw_tokens = []
    outline = OutlineBuilder()
    block_idx = 0
    after_break = False
    parts = [*_MARKUP_PATTERN.split(page), *[None] * _MARKUP_PATTERN.groups]
    for text, _, slash, tag, attributes in zip(
        *[iter(parts)] * (_MARKUP_PATTERN.groups + 1)
    ):
        if text:
            text = (
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            word_count = len(text.split())
            element = outline.add_text(text, word_count)
            form = (
                "linked"
                if outline.in_link
                else f"{'long' if word_count >= LONG_TEXT else 'short'} {element.form}"
            )
            raw_tokens.append((element, f"{form} words", block_idx, text, word_count))
            after_break = after_break and not word_count
        if tag:
            tag = tag.lower()
            element = outline.close(tag) if slash else outline.open(tag, attributes)
            # A single <br> counts as whitespace; two in a row end the block.
            block_idx += tag in BLOCK_TYPES or (tag == "br" and after_break)
            form = BLOCK_TYPES.get(tag, "link" if tag == "a" else "inline")
            raw_tokens.append(
                (element, f"{form} {'end' if slash else 'start'}", block_idx)
            )
            if after_break := tag == "br":
                raw_tokens.append((element, "break", block_idx, " "))
    outline.assign_zones()
    return _refine_token_kinds(
        [Token(element.zone, *fields) for element, *fields in raw_tokens]
    )
