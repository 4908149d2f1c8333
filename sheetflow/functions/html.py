"""HTML helpers applied per page inside Arrow-batched Spark UDFs.

``anchor_hrefs`` lists ``<a href>`` values as a tolerant parser sees them: anchors
in comments, scripts and styles are not elements, character references are
decoded, nothing else is changed.  ``text_at_path`` reads the text content of the
element at an absolute positional path (``/html/body/div[2]/p[2]``) after the
markup has been repaired the way a browser builds its tree.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements that never have children (HTML living standard, "void elements").
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
])

# Start tags that close an open <p> element (HTML living standard, "in body" insertion mode).
CLOSES_P = frozenset([
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div",
    "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
    "h6", "header", "hgroup", "hr", "li", "listing", "main", "menu", "nav", "ol", "p", "pre",
    "search", "section", "summary", "table", "ul", "dd", "dt", "plaintext", "xmp",
])

# Elements that bound the scope in which an open <p> or <li> is looked for.
_SCOPE_BOUNDARY = frozenset([
    "applet", "caption", "html", "table", "td", "th", "marquee", "object", "template", "button",
])
_LIST_BOUNDARY = _SCOPE_BOUNDARY | {"ol", "ul"}

_STEP = re.compile(r"^([a-zA-Z][a-zA-Z0-9]*)(?:\[(\d+)\])?$")


class _AnchorParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        href = None
        found = False
        for name, value in attrs:
            if name == "href":
                found = True
                href = value if value is not None else ""
        if found:
            self.hrefs.append(href)


def anchor_hrefs(html: str | None) -> list[str] | None:
    """``href`` values of all ``<a>`` elements in document order; ``None`` for no page."""
    if html is None:
        return None
    parser = _AnchorParser()
    parser.feed(html)
    parser.close()
    return parser.hrefs


class _Node:
    __slots__ = ("tag", "children", "parent")

    def __init__(self, tag: str, parent: "_Node | None"):
        self.tag = tag
        self.children: list = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    """Builds an element tree with the browser's implied-end-tag rules."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", None)
        self.stack: list[_Node] = [self.root]

    def _in_scope(self, tag: str, boundary: frozenset) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            node_tag = self.stack[i].tag
            if node_tag == tag:
                return i
            if node_tag in boundary:
                return -1
        return -1

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def _open(self, tag: str) -> _Node:
        node = _Node(tag, self.stack[-1])
        self.stack[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            i = self._in_scope("p", _SCOPE_BOUNDARY)
            if i > 0:
                self._close_to(i)
        if tag == "li":
            i = self._in_scope("li", _LIST_BOUNDARY)
            if i > 0:
                self._close_to(i)
        elif tag in ("dd", "dt"):
            for other in ("dd", "dt"):
                i = self._in_scope(other, _SCOPE_BOUNDARY)
                if i > 0:
                    self._close_to(i)
        node = self._open(tag)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag == "p" and self._in_scope("p", _SCOPE_BOUNDARY) < 0:
            self._open("p")  # a stray </p> makes an empty paragraph
            return
        if tag == "br":
            self._open("br")
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _text_content(node: _Node) -> str:
    parts: list[str] = []
    todo: list = [node]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            parts.append(item)
        else:
            todo.extend(reversed(item.children))
    return "".join(parts)


def parse_path(path: str) -> list[tuple[str, int]]:
    """``/html/body/div[2]`` to ``[("html", 1), ("body", 1), ("div", 2)]``."""
    steps = []
    for part in path.strip("/").split("/"):
        m = _STEP.match(part)
        if not m:
            raise ValueError(f"unsupported path step {part!r} in {path!r}")
        steps.append((m.group(1).lower(), int(m.group(2) or 1)))
    return steps


def text_at_path(html: str | None, steps: list[tuple[str, int]]) -> str | None:
    """Stripped text content of the element at a positional path, or ``None``."""
    if html is None:
        return None
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    node = builder.root
    for depth, (tag, position) in enumerate(steps):
        matches = [c for c in node.children if isinstance(c, _Node) and c.tag == tag]
        if not matches and depth == 0 and tag == "html":
            continue  # documents without an explicit <html> element
        if not matches and tag == "body" and node.tag == "html":
            continue
        if position > len(matches):
            return None
        node = matches[position - 1]
    return _text_content(node).strip()
