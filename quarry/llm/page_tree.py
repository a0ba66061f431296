"""Elements and text of a web page, read leniently."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements whose content is never shown as text of the page.
HIDDEN = frozenset("button datalist head iframe noscript object script select style svg template textarea title".split())

#: Elements that can stand in a head; any other one, and text, ends a head that is still open.
IN_HEAD = frozenset("base basefont bgsound head html link meta noscript script style template title".split())

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)

#: A start tag ends an open element of the second kind, unless one of the third lies between.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table", "tr")),
    "th": (("td", "th"), ("table", "tr")),
}

#: Words that class names and roles use for the parts of a page; tag names count as well.
PARTS = {
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs pagination pager toc",
    "header": "header masthead topbar branding banner",
    "footer": "footer colophon copyright imprint contentinfo",
    "side": "aside sidebar complementary related recommended widget trending popular",
    "notice": "notice cookie cookies consent gdpr alert popup modal dialog overlay warning",
    "advert": "ad ads adslot advert advertisement sponsor sponsored promo promotion",
    "form": "form search login signup subscribe subscription newsletter",
    "comments": "comment comments reply replies discussion disqus respond reactions",
    "share": "share sharing social follow",
    "main": "article main content post entry story text prose",
}
_PART_OF = {word: 1 << i for i, words in enumerate(PARTS.values()) for word in words.split()}
_NAMES = re.compile("[A-Z]?[a-z]+")


class PageTree(HTMLParser):
    """The parts of a page, in page order, and their text.

    An element is a part if it is a block, or if its names hint at its purpose;
    other elements belong to the part around them.  Of each part, ``tags``,
    ``parents``, ``depths`` and ``hints`` (bits, by :data:`PARTS`) are kept.
    ``runs`` are pieces of text as ``(part, block, in a link, text)``; a block
    ends wherever an element of :data:`BLOCKS` begins or ends.  ``marked`` are
    the parts with the attribute ``mark``.
    """

    def __init__(self, html: str, mark: str = ""):
        super().__init__()
        self.tags, self.parents, self.depths, self.hints = ["#page"], [0], [0], [0]
        self.runs: list[tuple[int, int, bool, str]] = []
        self.marked: set[int] = set()
        self._open, self._counts = [("#page", 0)], Counter()
        self._block, self._hidden, self._mark = 0, 0, mark
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._counts["head"] and (tag == "body" or tag not in IN_HEAD and self._open[-1][0] == "head"):
            self._end("head")
        if tag in BLOCKS:
            self._block += 1
            if self._counts["p"]:
                self._end("p")
        if tag in ENDS:
            ends, until = ENDS[tag]
            if any(self._counts[t] for t in ends):
                nearest = next((t for t, _ in reversed(self._open) if t in ends or t in until), None)
                if nearest in ends:
                    self._end(nearest)
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        hint = _PART_OF.get(tag, 0)
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                for word in _NAMES.findall(value):
                    hint |= _PART_OF.get(word.lower(), 0)
        part = self._open[-1][1]
        if hint or tag in BLOCKS:
            self.parents.append(part)
            self.depths.append(self.depths[part] + 1)
            part = len(self.tags)
            self.tags.append(tag)
            self.hints.append(hint)
            if any(name == self._mark for name, _ in attrs):
                self.marked.add(part)
        self._open.append((tag, part))
        self._counts[tag] += 1
        self._hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._block += 1
        if self._counts[tag]:
            self._end(tag)

    def _end(self, tag: str) -> None:
        while True:
            closed, _ = self._open.pop()
            self._counts[closed] -= 1
            self._hidden -= closed in HIDDEN
            if closed == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1][0] == "head" and data.strip():
            self._end("head")
        if not self._hidden:
            self.runs.append((self._open[-1][1], self._block, self._counts["a"] > 0, data))
