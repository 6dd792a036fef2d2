"""Read an HTML page as properly nested events, whatever its markup leaves open."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

OPEN, CLOSE, TEXT = range(3)

# A comment, a declaration or stray end, or a tag with its attributes. A page that ends inside one has no more text.
MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)"
    r"|(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"'=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[=\"'])*+)(?:>|\Z))",
    re.S,
)
# Elements that have no content.
VOID = frozenset("area base basefont br col embed frame hr img input link meta param source track wbr".split())
# Elements whose content is text up to their own end tag.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
# Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark output q ruby rb rt rp s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
# An open element on the left ends when one on the right starts in it.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "option": {"option", "optgroup"},
}
# Open inline elements among which an end tag looks for its start.
REACH = 64


def read_page(html: str) -> Iterator[tuple[int, str, str]]:
    """(kind, value, attributes) of every element start, element end and stretch of text, in page order.

    Every start has its end: elements left open end with their parent, and end
    tags without a start are passed over. Void elements start and end at once.
    """
    stack: list[str] = []
    opened: Counter[str] = Counter()

    def close(to: int) -> Iterator[tuple[int, str, str]]:
        while len(stack) > to:
            name = stack.pop()
            opened[name] -= 1
            yield CLOSE, name, ""

    def nearest_block() -> int:
        for i in range(len(stack) - 1, max(-1, len(stack) - 1 - REACH), -1):
            if stack[i] not in INLINE:
                return i
        return -1

    at = 0
    while found := MARKUP.search(html, at):
        if found.start() > at:
            yield TEXT, html[at : found.start()], ""
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if found["end"]:
            if not opened[name]:
                continue
            if name in INLINE:
                block = nearest_block()
                inside = [i for i in range(max(block + 1, len(stack) - REACH), len(stack)) if stack[i] == name]
                if inside:
                    yield from close(inside[-1])
            else:
                while stack[-1] != name:
                    yield from close(len(stack) - 1)
                yield from close(len(stack) - 1)
            continue
        if name not in INLINE:
            if opened["p"] and (block := nearest_block()) >= 0 and stack[block] == "p":
                yield from close(block)
            while (block := nearest_block()) >= 0 and name in ENDED_BY.get(stack[block], ()):
                yield from close(block)
        yield OPEN, name, found["rest"]
        if name in VOID:
            yield CLOSE, name, ""
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            stop = end.start() if end else len(html)
            if stop > at:
                yield TEXT, html[at:stop], ""
            yield CLOSE, name, ""
            at = end.end() if end else len(html)
        else:
            stack.append(name)
            opened[name] += 1
    if at < len(html):
        yield TEXT, html[at:], ""
    yield from close(0)
