"""A web page as a tree of block elements, with the text that stands in each."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run inside a line of text; they belong to the block around them.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never shown as part of a page's text.
HIDDEN = frozenset("audio button canvas datalist iframe noscript object script select style svg template textarea title "
                   "video".split())
#: What an element's start ends: the open elements on the left, unless one on the right stands between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "tbody": ({"tbody", "thead", "tr"}, {"table"}), "tfoot": ({"tbody", "thead", "tr"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 "
                           "h5 h6 header hr main menu nav ol p pre section table ul".split())
_TOKEN = re.compile(r"[a-z]+")


class PageTree(HTMLParser):
    """``parents`` and ``features`` of the block elements in page order, the first being the page
    itself, and ``blocks``: the element and the text of each unbroken stretch of text."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parents, self.names, self.words = [-1], ["page"], [()]
        self.own, self.linked = [0], [0]
        self.blocks: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = [("page", 0)]  # tag, and the block element it is or is in
        self.depths: dict[str, list[int]] = {}  # where in ``open`` each tag stands
        self.hidden = self.links = 0
        self.broken = True
        self.feed(html or "")
        self.close()
        self.blocks = [(at, text) for at, parts in self.blocks if (text := " ".join("".join(parts).split()))]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br" or tag in VOID:
            if self.blocks and not self.broken:
                self.blocks[-1][1].append(" ")
            self.broken |= tag == "hr"
            return
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        elif tag in ENDS_PARAGRAPH:
            self._end({"p"}, {"table", "td", "th", "button"})
        at = self.open[-1][1]
        if tag in HIDDEN:
            self.hidden += 1
        elif tag == "a":
            self.links += 1
        if tag not in INLINE and tag not in HIDDEN:
            self.parents.append(at)
            at = len(self.names)
            self.names.append(tag)
            self.words.append([w for k, v in attrs if v and k in ("class", "id", "role")
                               for w in _TOKEN.findall(v.lower())] if attrs else ())
            self.own.append(0)
            self.linked.append(0)
            self.broken = True
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, at))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end({tag}, set())

    def _end(self, tags: set[str], barriers: set[str]) -> None:
        """Close open elements up to the innermost of ``tags``, if no barrier comes first."""
        depth = self._innermost(tags)
        if not depth or self._innermost(barriers) > depth:
            return
        for closed, _ in self.open[depth:]:
            self.depths[closed].pop()
            self.hidden -= closed in HIDDEN
            self.links -= closed == "a"
            self.broken |= closed not in INLINE and closed not in HIDDEN
        del self.open[depth:]

    def _innermost(self, tags: set[str]) -> int:
        """Depth of the innermost open element of ``tags``, 0 if none is open."""
        depth = 0
        for tag in tags:
            if (at := self.depths.get(tag)) and at[-1] > depth:
                depth = at[-1]
        return depth

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if data.isspace():
            if not self.broken:
                self.blocks[-1][1].append(data)
            return
        at = self.open[-1][1]
        if self.broken:
            self.blocks.append((at, []))
            self.broken = False
        self.blocks[-1][1].append(data)
        self.own[at] += len(data)
        if self.links:
            self.linked[at] += len(data)

    def features(self) -> list[list[str]]:
        """What is known of each element: its tag and its parent's, the words of its class, id and
        role, and how much text and how many links stand in and below it."""
        below, links = self.own[:], self.linked[:]
        for i in range(len(below) - 1, 0, -1):
            below[self.parents[i]] += below[i]
            links[self.parents[i]] += links[i]
        return [[f"tag {name}", f"in {self.names[self.parents[i]]}", f"own {own.bit_length()}",
                 f"below {below[i].bit_length()}", f"links {5 * links[i] // (below[i] or 1)}", *words]
                for i, (name, own, words) in enumerate(zip(self.names, self.own, self.words))]
