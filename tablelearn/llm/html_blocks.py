"""The text blocks of an HTML page, with what the markup around them says about their role."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: A comment or declaration, or a tag; quoted attribute values may hold ``>``.
MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>
                        |(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)
                         (?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>)""", re.S | re.X)
#: Elements whose content is never text of the page.
SKIPPED = {"button", "canvas", "head", "iframe", "math", "noscript", "object", "script", "select",
           "style", "svg", "template", "textarea", "title"}
#: Elements that begin and end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details",
          "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1",
          "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main",
          "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td",
          "tfoot", "th", "thead", "tr", "ul"}
VOID = {"hr"}
#: Elements that end where the next of their kind begins.
REPEATING = {"dd", "dt", "li", "td", "th", "tr"}

#: Elements and ARIA roles that hold the article, or something else than the article.
CONTENT_ELEMENTS = {"article", "main"}
OTHER_ELEMENTS = {"aside", "dialog", "footer", "form", "header", "menu", "nav", "search"}
CONTENT_ROLES = {"article", "main"}
OTHER_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form",
               "menu", "menubar", "navigation", "search", "toolbar"}
#: Words in a class or id that tell the same.
CONTENT_WORDS = {"article", "articlebody", "content", "entry", "main", "post", "story"}
OTHER_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb",
               "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "copyright",
               "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar",
               "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo",
               "recommended", "related", "replies", "share", "sharing", "sidebar", "signup",
               "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")


class Block(NamedTuple):
    """``role`` is 1 inside an article, -1 inside something else and 0 where the markup doesn't say;
    ``path`` numbers the elements around the block, outermost first."""

    text: str
    tag: str
    role: int
    linked: int
    path: tuple[int, ...]


def _role(name: str, attributes: str, outer: int) -> int:
    """What an element says about its content, or ``outer`` if it says nothing."""
    if name in ("html", "body"):
        return outer
    own = {key.lower(): value.strip("\"'").lower() for key, value in ATTRIBUTE.findall(attributes)}
    role = own.get("role", "")
    hidden = "hidden" in own or own.get("aria-hidden") == "true" \
        or "display:none" in own.get("style", "").replace(" ", "")
    words = set(re.findall("[a-z]+", f"{own.get('class', '')} {own.get('id', '')}"))
    if hidden or role in OTHER_ROLES or words & OTHER_WORDS:
        return -1
    if name == "header" and outer == 1:  # the head of the article itself
        return outer
    if name in OTHER_ELEMENTS:
        return -1
    if name in CONTENT_ELEMENTS or role in CONTENT_ROLES or words & CONTENT_WORDS and outer >= 0:
        return 1
    return outer


def blocks(page: str) -> list[Block]:
    """All blocks with text, in page order. White space within a block is one space."""
    found: list[Block] = []
    pieces: list[str] = []
    linked = elements = at = 0
    in_link = False
    around = [("", 0, 0)]  # name, role and number of the open elements

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append(Block(text, around[-1][0], around[-1][1], min(linked, len(text)),
                               tuple(number for _, _, number in around)))
        pieces.clear()
        linked = 0

    while tag := MARKUP.search(page, at):
        pieces.append(page[at:tag.start()])
        linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name in SKIPPED and not tag["end"]:
            close = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            if name == "head":
                body = re.compile(r"<body[\s>]", re.I).search(page, at)
                at = min([m for m in (close and close.end(), body and body.start()) if m],
                         default=at)
            elif not tag["attributes"].endswith("/"):
                at = close.end() if close else len(page)
            pieces.append(" ")
        elif name == "a":
            in_link = not tag["end"]
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS:
            end_block()
            if tag["end"]:
                names = [own for own, _, _ in around]
                if name in names:
                    del around[len(names) - names[::-1].index(name) - 1:]
            elif name not in VOID:
                if around[-1][0] == "p" or name in REPEATING and around[-1][0] == name:
                    around.pop()
                elements += 1
                around.append((name, _role(name, tag["attributes"], around[-1][1]), elements))
    pieces.append(page[at:])
    end_block()
    return found
