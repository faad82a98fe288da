"""A small element tree of an HTML page, with simple selectors, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

UNCLOSED = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "wbr"})
# Elements whose text a reader of the page's article doesn't see or want.
NOT_CONTENT = frozenset({"script", "style", "nav", "aside", "footer", "template", "noscript"})


class Element:
    """An element with its attributes; ``children`` holds elements and text in page order."""

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children = tag, attrs, []

    def text(self) -> str | None:
        """All text inside, white space collapsed; null when there is none."""
        parts, open_ = [], [self]
        while open_:
            item = open_.pop()
            if isinstance(item, str):
                parts.append(item)
            elif item.tag not in NOT_CONTENT:
                parts.append(" " if item.tag == "br" else "")
                open_.extend(reversed(item.children))
        return " ".join("".join(parts).split()) or None

    def select(self, selector: str, skip: frozenset[str] = frozenset()) -> Iterator[Element]:
        """Elements inside this one that fit ``selector``, in page order, none within a ``skip`` element.

        A selector is ``tag`` or ``tag.class``; parts with spaces between them
        must lie inside each other.
        """
        steps = [part.split(".") for part in selector.split()]
        open_ = [(child, 0) for child in reversed(self.children)]
        while open_:
            item, depth = open_.pop()
            if isinstance(item, str) or item.tag in skip:
                continue
            tag, *classes = steps[depth]
            if item.tag == tag.lower() and set(classes) <= set((item.attrs.get("class") or "").split()):
                if depth == len(steps) - 1:
                    yield item
                else:
                    depth += 1
            open_.extend((child, depth) for child in reversed(item.children))


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in UNCLOSED:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Element(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_page(html: str) -> Element:
    """The page as a tree under a nameless root; stray end tags are ignored."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.open[0]
