"""Compiler for a small, sandboxed template language that turns conversations into training text.

``{{ expression }}`` writes a value, ``{% for x in list %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}`` and ``{% set x = ... %}`` control the flow, and
``{% generation %} ... {% endgeneration %}`` marks what a model should learn
to write. Expressions have strings, whole numbers, names, ``a.key``,
``a['key']``, comparisons, ``in``, ``and``/``or``/``not``, ``~`` (join as text)
and ``| filter``. Templates cannot call functions or reach Python attributes.

Source is parsed to a syntax tree, constant parts are folded, and the tree
becomes nested Python closures: rendering does not look at the source again.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

Value = Callable[[dict], Any]
TOKEN = re.compile(r"""\s*(?:(?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|<=|>=|[<>|~.()\[\]=]))""", re.S)
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
CONSTANTS = {"true": True, "false": False, "none": None}
COMPARE = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, ">": operator.gt, "<=": operator.le, ">=": operator.ge, "in": lambda a, b: a in b}


class TemplateError(ValueError):
    """The template is not valid, or it asks for something its data does not have."""


@dataclass
class Node:
    """A part of the syntax tree: its kind, a plain value, and its children."""

    kind: str
    value: Any = None
    children: list[Node] = field(default_factory=list)


def as_text(value: Any) -> str:
    return "" if value is None else str(value)


def _item(holder: Any, key: Any) -> Any:
    if isinstance(holder, Mapping):
        return holder.get(key)
    if isinstance(holder, list) and isinstance(key, int):
        return holder[key] if -len(holder) <= key < len(holder) else None
    raise TemplateError(f"{type(holder).__name__} has no item {key!r}")


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            match = TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"unexpected text: {source[at : at + 20]!r}")
            self.tokens.append((match.lastgroup, match[match.lastgroup]))
            at = match.end()

    def take(self, *texts: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "string" and self.tokens[0][1] in texts:
            return self.tokens.pop(0)[1]
        return None

    def need(self, text: str) -> None:
        if not self.take(text):
            raise TemplateError(f"expected {text!r}")

    def name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name":
            raise TemplateError("expected a name")
        return self.tokens.pop(0)[1]

    def whole(self) -> Node:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", None, [node, self.both()])
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", None, [node, self.negated()])
        return node

    def negated(self) -> Node:
        return Node("not", None, [self.negated()]) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        sign = self.take(*COMPARE)
        return Node("compare", sign, [node, self.joined()]) if sign else node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("~"):
            node = Node("join", None, [node, self.filtered()])
        return node

    def filtered(self) -> Node:
        node = self.primary()
        while self.take("|"):
            node = Node("filter", self.name(), [node])
        return node

    def primary(self) -> Node:
        if self.take("("):
            node = self.either()
            self.need(")")
        elif not self.tokens:
            raise TemplateError("an expression is missing")
        else:
            kind, text = self.tokens.pop(0)
            if kind == "string":
                node = Node("constant", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
            elif kind == "number":
                node = Node("constant", int(text))
            elif kind == "name":
                node = Node("constant", CONSTANTS[text]) if text in CONSTANTS else Node("name", text)
            else:
                raise TemplateError(f"unexpected {text!r}")
        while sign := self.take(".", "["):
            key = Node("constant", self.name()) if sign == "." else self.either()
            if sign == "[":
                self.need("]")
            node = Node("item", None, [node, key])
        return node


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S)

    def block(ends: tuple[str, ...]) -> tuple[Node, str]:
        body = Node("block")
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                body.children.append(Node("write", None, [_Expression(piece[2:-2]).whole()]))
            elif not piece.startswith("{%"):
                body.children.append(Node("text", piece))
            else:
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in ends:
                    return body, f"{word} {rest}"
                body.children.append(statement(word, rest))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return body, ""

    def statement(word: str, rest: str) -> Node:
        if word == "for":
            head = _Expression(rest)
            name = head.name()
            head.need("in")
            return Node("for", name, [head.whole(), block(("endfor",))[0]])
        if word == "set":
            head = _Expression(rest)
            name = head.name()
            head.need("=")
            return Node("set", name, [head.whole()])
        if word == "generation":
            return Node("generation", None, [block(("endgeneration",))[0]])
        if word == "if":
            then, end = block(("elif", "else", "endif"))
            other = Node("block")
            if end.startswith("elif"):
                other = statement("if", end[5:])
            elif end.startswith("else"):
                other = block(("endif",))[0]
            return Node("if", None, [_Expression(rest).whole(), then, other])
        raise TemplateError(f"unknown statement {word!r}")

    return block(())[0]


def fold(node: Node, filters: Mapping[str, Callable]) -> Node:
    """The tree with constant expressions evaluated, decided branches chosen and neighbouring texts joined."""
    children = [fold(c, filters) for c in node.children]
    node = Node(node.kind, node.value, children)
    known = bool(children) and all(c.kind == "constant" for c in children)
    if node.kind in ("or", "and", "not", "compare", "join", "filter", "item") and known:
        return Node("constant", _value(node, filters)({}))
    if node.kind == "write" and known:
        return Node("text", as_text(children[0].value))
    if node.kind == "if" and children[0].kind == "constant":
        return children[1] if children[0].value else children[2]
    if node.kind == "block":
        flat: list[Node] = []
        for child in children:
            for part in child.children if child.kind == "block" else [child]:
                if part.kind == "text" and flat and flat[-1].kind == "text":
                    flat[-1] = Node("text", flat[-1].value + part.value)
                elif part.kind != "text" or part.value:
                    flat.append(part)
        return Node("block", None, flat)
    return node


def _value(node: Node, filters: Mapping[str, Callable]) -> Value:
    """The closure that evaluates an expression in a scope."""
    parts = [_value(c, filters) for c in node.children]
    if node.kind == "constant":
        return lambda scope, value=node.value: value
    if node.kind == "name":
        return lambda scope, name=node.value: scope.get(name)
    if node.kind == "not":
        return lambda scope: not parts[0](scope)
    if node.kind == "filter":
        if node.value not in filters:
            raise TemplateError(f"unknown filter {node.value!r}")
        return lambda scope, apply=filters[node.value]: apply(parts[0](scope))
    first, second = parts
    if node.kind == "or":
        return lambda scope: first(scope) or second(scope)
    if node.kind == "and":
        return lambda scope: first(scope) and second(scope)
    if node.kind == "join":
        return lambda scope: as_text(first(scope)) + as_text(second(scope))
    if node.kind == "item":
        return lambda scope: _item(first(scope), second(scope))
    return lambda scope, test=COMPARE[node.value]: test(first(scope), second(scope))


class _Output:
    """Written text and the spans of it that a model should learn."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _writer(node: Node, filters: Mapping[str, Callable]) -> Callable[[dict, _Output], None]:
    """The closure that renders a statement."""
    if node.kind == "text":
        return lambda scope, out, text=node.value: out.write(text)
    if node.kind == "write":
        value = _value(node.children[0], filters)
        return lambda scope, out: out.write(as_text(value(scope)))
    if node.kind == "set":
        value = _value(node.children[0], filters)
        return lambda scope, out, name=node.value: scope.__setitem__(name, value(scope))
    if node.kind == "block":
        steps = [_writer(c, filters) for c in node.children]

        def run_all(scope: dict, out: _Output) -> None:
            for step in steps:
                step(scope, out)

        return run_all
    if node.kind == "generation":
        body = _writer(node.children[0], filters)

        def marked(scope: dict, out: _Output) -> None:
            start = out.length
            body(scope, out)
            out.spans.append((start, out.length))

        return marked
    head = _value(node.children[0], filters)
    if node.kind == "if":
        then, other = (_writer(c, filters) for c in node.children[1:])
        return lambda scope, out: (then if head(scope) else other)(scope, out)
    body, name = _writer(node.children[1], filters), node.value

    def repeated(scope: dict, out: _Output) -> None:
        items = head(scope) or []
        if not isinstance(items, list):
            raise TemplateError("for needs a list")
        for at, item in enumerate(items):
            body(scope | {name: item, "loop": {"index": at + 1, "first": at == 0, "last": at == len(items) - 1}}, out)

    return repeated


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from a scope to (text, spans under generation markers, in code points)."""
    known = {"trim": lambda v: as_text(v).strip(), "length": lambda v: len(v or "")} | dict(filters or {})
    write = _writer(fold(parse(source), known), known)

    def render(scope: dict) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        write(dict(scope), out)
        return "".join(out.parts), out.spans

    return render
