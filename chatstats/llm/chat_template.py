"""A small template language for chat transcripts, compiled to Python closures.

    {{ expression }}                                     writes a value
    {% for name in expression %} ... {% endfor %}        repeats
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
                                                         chooses
    {% generation %} ... {% endgeneration %}             marks what a model is to learn

Expressions have strings, numbers, names, ``name.field`` (of a mapping), ``==``,
``!=``, ``+``, ``and``, ``or``, ``not``, conditionals and ``value | filter``.
``and``, ``or`` and conditionals give one of their values and compute no other.
In a repetition, ``loop.index`` counts from 1 and ``loop.first`` marks the first.
A template can do nothing else: it reaches no attributes, calls or builtins.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)

#: A written piece of text, and whether it is under the generation mark.
Piece = tuple[str, bool]
Values = dict[str, Any]


def escape(text: str) -> str:
    """Put a backslash before each backslash and bar, so that no marker can occur in a text."""
    return re.sub(r"[\\|]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "lower": str.lower, "upper": str.upper}


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass
class Constant:
    value: Any


@dataclass
class Computed:
    of: Callable[[Values], Any]


Expression = Constant | Computed


def apply(function: Callable, *parts: Expression) -> Expression:
    """A function of expressions; of constants alone, it is computed at once."""
    if all(isinstance(part, Constant) for part in parts):
        return Constant(function(*(part.value for part in parts)))
    readers = [closure(part) for part in parts]
    if len(readers) == 1:
        (only,) = readers
        return Computed(lambda values: function(only(values)))
    return Computed(lambda values: function(*(read(values) for read in readers)))


def choose(test: Expression, yes: Expression, no: Expression) -> Expression:
    if isinstance(test, Constant):
        return yes if test.value else no
    holds, first, second = map(closure, (test, yes, no))
    return Computed(lambda values: first(values) if holds(values) else second(values))


def either(both: bool) -> Callable[[Expression, Expression], Expression]:
    """``and`` if ``both``, else ``or``: the second value only where the first leaves it open."""

    def join(left: Expression, right: Expression) -> Expression:
        if isinstance(left, Constant):
            return right if bool(left.value) == both else left
        first, second = closure(left), closure(right)

        def read(values: Values) -> Any:
            found = first(values)
            return second(values) if bool(found) == both else found

        return Computed(read)

    return join


def closure(part: Expression) -> Callable[[Values], Any]:
    if isinstance(part, Constant):
        value = part.value
        return lambda values: value
    return part.of


def expression(source: str) -> Expression:
    try:
        return convert(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source.strip()}") from error


def convert(node: ast.expr) -> Expression:
    match node:
        case ast.Constant(value=str() | int() | float() | None as value):
            return Constant(value)
        case ast.Name(id=name):
            return Computed(operator.itemgetter(name))
        case ast.Attribute(value=owner, attr=name):
            return apply(operator.itemgetter(name), convert(owner))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return apply(FILTERS[name], convert(left))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return apply(operator.add, convert(left), convert(right))
        case ast.Compare(left=left, ops=[ast.Eq() | ast.NotEq() as test], comparators=[right]):
            return apply(operator.eq if isinstance(test, ast.Eq) else operator.ne, convert(left), convert(right))
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            return apply(operator.not_, convert(operand))
        case ast.BoolOp(op=kind, values=parts):
            return reduce(either(isinstance(kind, ast.And)), map(convert, parts))
        case ast.IfExp(test=test, body=yes, orelse=no):
            return choose(*map(convert, (test, yes, no)))
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


@dataclass
class Write:
    value: Expression


@dataclass
class Repeat:
    name: str
    items: Expression
    body: list


@dataclass
class Choose:
    test: Expression
    yes: list
    no: list


@dataclass
class Generation:
    body: list


def parse(source: str) -> list:
    """The syntax tree: a list of statements."""
    tags = [(m.start(), m.end(), m[1], (m[2] or "").strip()) for m in TAG.finditer(source)]
    at, position = 0, 0

    def block(*closers: str) -> tuple[list, str]:
        nonlocal at, position
        body: list = []
        while at < len(tags):
            start, end, written, word = tags[at]
            body.append(Write(Constant(source[position:start])))
            at, position = at + 1, end
            if written is not None:
                body.append(Write(expression(written)))
            elif word.partition(" ")[0] in closers:
                return body, word
            elif word == "generation":
                body.append(Generation(block("endgeneration")[0]))
            elif found := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", word, re.DOTALL):
                body.append(Repeat(found[1], expression(found[2]), block("endfor")[0]))
            elif found := re.fullmatch(r"if\s+(.+)", word, re.DOTALL):
                body.append(choice(found[1]))
            else:
                raise TemplateError(f"unexpected tag: {word}")
        if closers:
            raise TemplateError(f"missing tag: {closers[-1]}")
        body.append(Write(Constant(source[position:])))
        return body, ""

    def choice(test: str) -> Choose:
        yes, closer = block("elif", "else", "endif")
        word, _, next_test = closer.partition(" ")
        no = [choice(next_test)] if word == "elif" else block("endif")[0] if word == "else" else []
        return Choose(expression(test), yes, no)

    return fold(block()[0])


def fold(body: list) -> list:
    """The statements with constant choices made and neighbouring constant texts joined."""
    folded: list = []
    for node in body:
        match node:
            case Choose(test=Constant(value=chosen), yes=yes, no=no):
                new = fold(yes if chosen else no)
            case Choose(test=test, yes=yes, no=no):
                new = [Choose(test, fold(yes), fold(no))]
            case Repeat(name=name, items=items, body=inner):
                new = [Repeat(name, items, fold(inner))]
            case Generation(body=inner):
                new = [Generation(fold(inner))]
            case _:
                new = [node]
        for one in new:
            match folded, one:
                case _, Write(value=Constant(value="")):
                    pass
                case [*_, Write(value=Constant(value=before))], Write(value=Constant(value=text)):
                    folded[-1] = Write(Constant(f"{before}{text}"))
                case _:
                    folded.append(one)
    return folded


def compile_body(body: list, learned: bool = False) -> Callable[[Values], Iterator[Piece]]:
    steps = [compile_statement(node, learned) for node in body]

    def run(values: Values) -> Iterator[Piece]:
        for step in steps:
            yield from step(values)

    return run


def compile_statement(node: Any, learned: bool) -> Callable[[Values], Iterator[Piece]]:
    match node:
        case Write(value=Constant(value=value)):
            piece = ((str(value), learned),)
            return lambda values: piece
        case Write(value=value):
            read = closure(value)
            return lambda values: ((str(read(values)), learned),)
        case Generation(body=body):
            return compile_body(body, True)
        case Choose(test=test, yes=yes, no=no):
            holds, first, second = closure(test), compile_body(yes, learned), compile_body(no, learned)
            return lambda values: first(values) if holds(values) else second(values)
        case Repeat(name=name, items=items, body=body):
            each, inner = closure(items), compile_body(body, learned)

            def repeat(values: Values) -> Iterator[Piece]:
                for index, item in enumerate(each(values), 1):
                    yield from inner({**values, "loop": {"index": index, "first": index == 1}, name: item})

            return repeat
    raise TypeError(node)


def compile_template(source: str) -> Callable[[Values], Iterator[Piece]]:
    """A function from the template's values to the pieces that it writes, one by one.

    Repeated items are taken as they are needed, so they may be a stream.
    """
    return compile_body(parse(source))
