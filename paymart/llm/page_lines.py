"""The lines of text of a web page, each with the part of the page it stands in."""

from __future__ import annotations

import html
import re

PLAIN, ARTICLE, FURNITURE = 0, 1, 2
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|template|svg|textarea|select|iframe|object|noscript)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?][^>]*>",
    re.S | re.I,
)
#: Elements that hold others and end a line of text.
_HOLDERS = frozenset(
    "address article aside blockquote body button dd details dialog div dl dt fieldset figcaption figure footer form header"
    " html li main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
_BREAKS = _HOLDERS | frozenset("p h1 h2 h3 h4 h5 h6 hr pre option legend caption".split())
_VOID = frozenset("area base br col embed img input link meta param source track wbr".split())
_NEVER_TEXT = frozenset("nav aside form footer dialog menu button fieldset".split())
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Names of elements that hold adverts, notices, menus or readers' comments. A name counts only as a whole.
_FURNITURE_NAMES = (
    r"ads?|advert(?:s|isements?|ising)?|banners?|promos?|promotions?|sponsor(?:s|ed)?|cookies?|consent|notices?|notifications?|alerts?|popups?|modals?"
    r"|newsletters?|subscribe|subscription|side-?bar|nav|nav-?bar|navigation|menus?|bread-?crumbs?|masthead|footer|comments?|comment-form|disqus|replies"
    r"|socials?|social-(?:links|media)|share|sharing|share-(?:buttons|links)|related|related-(?:posts|articles|links|stories|content)|widgets?|log-?in|sign-?up"
    r"|search|contentinfo|complementary"
)
#: Words that may stand around such a name and say only where or how it is shown.
_AROUND = "site|page|main|top|bottom|left|right|header|user|reader|post|article|google|cookie|box|bar|area|block|list|section|container|wrapper|wrap|inner|slot|unit|banner|notice|\\d+"
_NAMED = re.compile(rf"(?:(?:{_AROUND})[-_])*(?:{_FURNITURE_NAMES})(?:[-_](?:{_AROUND}))*", re.I)
_ARTICLE = re.compile(r"(?:^|\s)(?:main|articlebody)(?:$|\s)", re.I)


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if "=" in attributes else ""


def _is_furniture(names: str) -> bool:
    return any(map(_NAMED.fullmatch, names.split()))


def _kind(tag: str, attributes: str, outer: int) -> int:
    names = _names(attributes)
    if outer == FURNITURE or tag in _NEVER_TEXT or (tag == "header" and outer != ARTICLE):
        return FURNITURE
    if tag not in ("html", "body") and _is_furniture(names):
        return FURNITURE
    return ARTICLE if tag in ("article", "main") or _ARTICLE.search(names) else outer


def page_lines(page: str) -> list[tuple[str, int]]:
    """Text and kind of every line outside scripts, styles and the like, in page order.

    Block elements end a line. Character references are decoded and white space
    becomes single spaces. End tags without a start, and elements never closed, are
    taken as browsers take them: the first are ignored, the others end with their parent.
    Adverts and the like inside a line are left out of it.
    """
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    open_tags: list[tuple[str, int]] = []
    muted: list[str] = []
    kind = line_kind = PLAIN

    def end_line() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            lines.append((text, line_kind))
        parts.clear()
        muted.clear()

    last = 0
    for found in _TAG.finditer(page):
        if not muted:
            parts.append(page[last : found.start()])
        last = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in _BREAKS:
            if muted and tag == muted[-1]:
                muted.pop() if found[2] else muted.append(tag)
            elif tag and not found[2] and not muted and tag not in _VOID and _is_furniture(_names(found[4])):
                muted.append(tag)
            continue
        end_line()
        if tag in _HOLDERS:
            if not found[2]:
                kind = _kind(tag, found[4], kind)
                open_tags.append((tag, kind))
            elif any(tag == name for name, _ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
                kind = open_tags[-1][1] if open_tags else PLAIN
        line_kind = FURNITURE if not found[2] and tag not in _HOLDERS and _is_furniture(_names(found[4])) else kind
    if not muted:
        parts.append(page[last:])
    end_line()
    return lines
