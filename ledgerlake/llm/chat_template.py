"""A small sandboxed template language for conversations, compiled to Python closures.

Text stands for itself. ``{{ expression }}`` prints a value; ``{% for m in
messages %}``, ``{% if %} / {% elif %} / {% else %}`` and ``{% set name = expression %}`` work as
in other template languages; ``{% generation %} ... {% endgeneration %}`` marks what a model learns to write.
A dash inside a tag's brace drops the white space next to it. Expressions know constants, names,
``m.role`` or ``m['role']``, comparisons, ``and``/``or``/``not``, ``a if b else c``, ``+`` and
filters (``m.text | trim``; a filter takes everything on its left up to a comparison). They can
neither call functions nor reach attributes of Python objects.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

Scope = dict[str, Any]
Value = Callable[[Scope], Any]
Piece = tuple[str, bool]

_TAG = re.compile(r"(\{\{-?.*?-?\}\}|\{%-?.*?-?%\}|\{#.*?#\})", re.DOTALL)
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le,
            ast.Gt: operator.gt, ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


class TemplateError(ValueError):
    """The template uses something the language does not have."""


@dataclass
class Text:
    text: str


@dataclass
class Print:
    value: ast.expr


@dataclass
class Assign:
    name: str
    value: ast.expr


@dataclass
class Loop:
    name: str
    over: ast.expr
    body: list = field(default_factory=list)


@dataclass
class Choice:
    branches: list[tuple[ast.expr, list]]


@dataclass
class Generation:
    body: list = field(default_factory=list)


def parse(source: str) -> list:
    """The syntax tree of a template: a list of nodes."""
    root: list = []
    open_tags: list[tuple[str, Any, list]] = [("", None, root)]
    drop_space = False
    for part in _TAG.split(source):
        if not part.startswith(("{{", "{%", "{#")):
            text = part.lstrip() if drop_space else part
            drop_space = False
            open_tags[-1][2].append(Text(text))
            continue
        if part.startswith("{#"):
            continue
        if part[2] == "-" and open_tags[-1][2] and isinstance(open_tags[-1][2][-1], Text):
            open_tags[-1][2][-1].text = open_tags[-1][2][-1].text.rstrip()
        drop_space = part[-3] == "-"
        inner = part[2:-2].strip("-").strip()
        if part.startswith("{{"):
            open_tags[-1][2].append(Print(_expression(inner)))
            continue
        word, _, rest = inner.partition(" ")
        kind, node, body = open_tags[-1]
        if word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.DOTALL)):
            loop = Loop(m[1], _expression(m[2]))
            body.append(loop)
            open_tags.append(("for", loop, loop.body))
        elif word == "if":
            choice = Choice([(_expression(rest), [])])
            body.append(choice)
            open_tags.append(("if", choice, choice.branches[0][1]))
        elif word in ("elif", "else") and kind == "if":
            node.branches.append((_expression(rest if word == "elif" else "True"), []))
            open_tags[-1] = ("if", node, node.branches[-1][1])
        elif word == "generation":
            marked = Generation()
            body.append(marked)
            open_tags.append(("generation", marked, marked.body))
        elif word == "set" and (m := re.fullmatch(r"(\w+)\s*=\s*(.+)", rest.strip(), re.DOTALL)):
            body.append(Assign(m[1], _expression(m[2])))
        elif word == f"end{kind}" and kind:
            open_tags.pop()
        else:
            raise TemplateError(f"unexpected tag: {part}")
    if len(open_tags) > 1:
        raise TemplateError(f"a {open_tags[-1][0]} tag is not closed")
    return root


def _expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source}") from error


def _member(value: Any, name: Any) -> Any:
    return value.get(name) if isinstance(value, Mapping) else None


def _shown(value: Any) -> str:
    return "" if value is None else str(value)


class Compiler:
    """Turns a syntax tree into closures, working out constant parts once."""

    def __init__(self, filters: dict[str, Callable[[str], str]]):
        self.filters = {"trim": str.strip, "upper": str.upper, "lower": str.lower, **filters}

    def value(self, node: ast.expr) -> tuple[Value, bool]:
        """A closure for an expression, and whether it gives the same value in every scope."""
        match node:
            case ast.Constant(value=v):
                return lambda scope: v, True
            case ast.Name(id=name):
                return lambda scope: scope.get(name), False
            case ast.Attribute(value=inner, attr=name):
                return self._apply(lambda v: _member(v, name), inner)
            case ast.Subscript(value=inner, slice=key):
                return self._apply(_member, inner, key)
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in self.filters:
                convert = self.filters[name]
                return self._apply(lambda v: convert(_shown(v)), left)
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return self._apply(lambda a, b: a + b if type(a) is type(b) is int else _shown(a) + _shown(b), left, right)
            case ast.UnaryOp(op=ast.Not(), operand=inner):
                return self._apply(operator.not_, inner)
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
                return self._apply(_COMPARE[type(op)], left, right)
            case ast.BoolOp(op=op, values=[first, *rest]):
                last = rest[0] if len(rest) == 1 else ast.BoolOp(op=op, values=rest)
                (a, fixed_a), (b, fixed_b) = self.value(first), self.value(last)
                if isinstance(op, ast.And):
                    return self._fixed(lambda scope: a(scope) and b(scope), fixed_a and fixed_b)
                return self._fixed(lambda scope: a(scope) or b(scope), fixed_a and fixed_b)
            case ast.IfExp(test=test, body=body, orelse=other):
                (t, fixed_t), (a, fixed_a), (b, fixed_b) = map(self.value, (test, body, other))
                if fixed_t:
                    return (a, fixed_a) if t({}) else (b, fixed_b)
                return lambda scope: a(scope) if t(scope) else b(scope), False
        raise TemplateError(f"not allowed in an expression: {ast.unparse(node)}")

    def _apply(self, function: Callable, *inputs: ast.expr) -> tuple[Value, bool]:
        parts = [self.value(x) for x in inputs]
        getters = [p[0] for p in parts]
        return self._fixed(lambda scope: function(*[g(scope) for g in getters]), all(p[1] for p in parts))

    @staticmethod
    def _fixed(value: Value, is_fixed: bool) -> tuple[Value, bool]:
        if not is_fixed:
            return value, False
        result = value({})
        return lambda scope: result, True

    def fold(self, nodes: list) -> list:
        """The tree with constant prints as text, constant choices made and neighbouring texts joined."""
        out: list = []
        for node in nodes:
            match node:
                case Print(value=expression) if self.value(expression)[1]:
                    found = [Text(_shown(self.value(expression)[0]({})))]
                case Loop() | Generation():
                    node.body = self.fold(node.body)
                    found = [node]
                case Choice(branches=branches):
                    left = []
                    for test, body in branches:
                        get, is_fixed = self.value(test)
                        if not is_fixed or get({}):
                            left.append((test, self.fold(body)))
                        if is_fixed and get({}):
                            break
                    decided = left and self.value(left[0][0])[1]
                    found = left[0][1] if decided else [Choice(left)] if left else []
                case _:
                    found = [node]
            for x in found:
                if isinstance(x, Text) and out and isinstance(out[-1], Text):
                    out[-1] = Text(out[-1].text + x.text)
                elif not (isinstance(x, Text) and not x.text):
                    out.append(x)
        return out

    def body(self, nodes: list, marked: bool = False) -> Callable[[Scope], Iterator[Piece]]:
        steps = [self._step(node, marked) for node in nodes]

        def run(scope: Scope) -> Iterator[Piece]:
            for step in steps:
                yield from step(scope)
        return run

    def _step(self, node: Any, marked: bool) -> Callable[[Scope], Iterable[Piece]]:
        match node:
            case Text(text=text):
                piece = [(text, marked)]
                return lambda scope: piece
            case Print(value=expression):
                get = self.value(expression)[0]
                return lambda scope: [(_shown(get(scope)), marked)]
            case Assign(name=name, value=expression):
                new = self.value(expression)[0]

                def assign(scope: Scope) -> Iterable[Piece]:
                    scope[name] = new(scope)
                    return ()
                return assign
            case Generation(body=inner):
                return self.body(inner, True)
            case Choice(branches=branches):
                tests = [(self.value(test)[0], self.body(inner, marked)) for test, inner in branches]
                return lambda scope: next((run(scope) for test, run in tests if test(scope)), ())
            case Loop(name=name, over=over, body=inner):
                items, run = self.value(over)[0], self.body(inner, marked)

                def loop(scope: Scope) -> Iterator[Piece]:
                    rest = iter(items(scope) or ())
                    item = next(rest, loop)  # the function itself stands for "no more items"
                    index = 0
                    while item is not loop:
                        after = next(rest, loop)
                        index += 1
                        yield from run(scope | {name: item, "loop": {
                            "index": index, "index0": index - 1, "first": index == 1, "last": after is loop}})
                        item = after
                return loop
        raise TemplateError(f"unknown node: {node}")


def compile_template(source: str, filters: dict[str, Callable[[str], str]] | None = None
                     ) -> Callable[[Iterable[Mapping]], Iterator[Piece]]:
    """A function from messages to pieces of text, each with whether it lies in a generation block.

    Messages are taken one at a time, so a conversation of any length is rendered in constant memory.
    """
    compiler = Compiler(filters or {})
    run = compiler.body(compiler.fold(parse(source)))
    return lambda messages: run({"messages": messages})
