"""Parser for the chat template language, a small subset of Jinja.

Statements: ``{{ value }}``, ``{% if %}`` with ``elif`` and ``else``, ``{% for x in items %}``,
``{% set x = value %}``, ``{% generation %}`` around text that a model should learn to produce, and
``{# comments #}``. A ``-`` just inside a tag strips the whitespace on that side of it.

Expressions: strings, integers, ``true``, ``false``, ``none``, lists, ``a.b``, ``a[i]``, ``+ - % ~``,
comparisons, ``in``, ``and``, ``or``, ``not``, ``a if test else b`` and ``value | filter(a, b)``.
"""

import re
from collections import deque
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """Raised when a template is malformed or performs an unsupported operation."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to its arguments."""

    function: str
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    """A short-circuit conditional. A missing branch yields the test's value, as in ``and``/``or``."""

    test: "Expression"
    then: "Expression | None"
    otherwise: "Expression | None"


@dataclass(frozen=True)
class Output:
    value: "Expression"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class If:
    test: "Expression"
    then: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class For:
    name: str
    items: "Expression"
    body: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


Expression = Constant | Variable | Apply | Conditional
Statement = Output | Assign | If | For | Generation
Block = tuple[Statement, ...]

_OPENING = re.compile(r"(\{[{%#])(-?)")
_CLOSING = {"{{": "}}", "{%": "%}", "{#": "#}"}
_TOKEN = re.compile(
    r"""\s*(-?[}%]\}|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|\w+|[=!<>]=|[-+%~<>=|.,()\[\]])""",
    re.ASCII | re.DOTALL,
)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE = [
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
]
_END = ""


def parse(source: str) -> Block:
    """Parse a template into an abstract syntax tree."""
    try:
        return _Parser(_tokenize(source)).block(_END)[0]
    except RecursionError:
        raise TemplateError("the template is nested too deeply") from None


def _tokenize(source: str) -> deque[str | Constant]:
    """Tokenize a template into constants for the text between tags and strings for tag tokens."""
    tokens = deque()
    position = 0
    strip_leading = False
    while True:
        opening = _OPENING.search(source, position)
        text = source[position : opening.start() if opening else None]
        text = text.lstrip() if strip_leading else text
        tokens.append(Constant(text.rstrip() if opening and opening[2] else text))
        if not opening:
            return tokens
        closing = _CLOSING[opening[1]]
        position = opening.end()
        if closing not in source[position:]:
            raise TemplateError(f"the tag at position {opening.start()} is not closed")
        if opening[1] == "{#":
            position = source.index(closing, position) + len(closing)
        else:
            tokens.append(opening[1])
            while tokens[-1] != closing:
                if not (token := _TOKEN.match(source, position)):
                    raise TemplateError(
                        f"cannot read {source[position : position + 20]!r}"
                    )
                tokens.append(closing if token[1] == f"-{closing}" else token[1])
                position = token.end()
        strip_leading = source.endswith(f"-{closing}", 0, position)


class _Parser:
    """Recursive descent parser over a token queue."""

    def __init__(self, tokens: deque[str | Constant]):
        self._tokens = tokens

    def block(self, *end_keywords: str) -> tuple[Block, str]:
        """Parse statements up to one of ``end_keywords`` and return them with that keyword."""
        statements = []
        while True:
            token = self._next()
            if isinstance(token, Constant):
                statements.append(Output(token))
            elif token == "{{":
                statements.append(Output(self._expression_until("}}")))
            elif (keyword := self._next()) in end_keywords:
                return tuple(statements), keyword
            else:
                statements.append(self._statement(keyword))

    def _statement(self, keyword: str) -> Statement:
        match keyword:
            case "if":
                test = self._expression_until("%}")
                then_block, end_keyword = self.block("elif", "else", "endif")
                if end_keyword == "elif":
                    return If(test, then_block, (self._statement("if"),))
                self._expect("%}")
                return If(
                    test,
                    then_block,
                    self._body("endif") if end_keyword == "else" else (),
                )
            case "for":
                name = self._name()
                self._expect("in")
                return For(name, self._expression_until("%}"), self._body("endfor"))
            case "set":
                name = self._name()
                self._expect("=")
                return Assign(name, self._expression_until("%}"))
            case "generation":
                self._expect("%}")
                return Generation(self._body("endgeneration"))
        raise TemplateError(f"unexpected {keyword or 'end of the template'}")

    def _body(self, end_keyword: str) -> Block:
        body, _ = self.block(end_keyword)
        self._expect("%}")
        return body

    def _expression_until(self, closing: str) -> Expression:
        expr = self._expression()
        self._expect(closing)
        return expr

    def _expression(self) -> Expression:
        expr = self._either()
        if not self._accept("if"):
            return expr
        test = self._either()
        return Conditional(
            test, expr, self._expression() if self._accept("else") else Constant(None)
        )

    def _either(self) -> Expression:
        left = self._both()
        return Conditional(left, None, self._either()) if self._accept("or") else left

    def _both(self) -> Expression:
        left = self._negation()
        return Conditional(left, self._both(), None) if self._accept("and") else left

    def _negation(self) -> Expression:
        return (
            Apply("not", (self._negation(),))
            if self._accept("not")
            else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE):
            return self._postfix()
        expr = self._binary(level + 1)
        while operator := self._accept(*_PRECEDENCE[level]):
            if operator == "not":
                operator = f"not {self._expect('in')}"
            expr = Apply(operator, (expr, self._binary(level + 1)))
        return expr

    def _postfix(self) -> Expression:
        expr = self._atom()
        while operator := self._accept(".", "[", "|"):
            if operator == "|":
                name = self._name()
                expr = Apply(
                    name, (expr, *(self._list(")") if self._accept("(") else ()))
                )
            else:
                key = (
                    Constant(self._name())
                    if operator == "."
                    else self._expression_until("]")
                )
                expr = Apply("[]", (expr, key))
        return expr

    def _atom(self) -> Expression:
        if self._accept("("):
            return self._expression_until(")")
        if self._accept("["):
            return Apply("[,]", self._list("]"))
        if self._accept("-"):
            return Apply("-", (Constant(0), self._postfix()))
        if self._tokens[0].isdigit():
            return Constant(int(self._next()))
        if self._tokens[0][0] in "'\"":
            raw_string = self._next()[1:-1]
            return Constant(
                re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), raw_string)
            )
        name = self._name()
        return (
            Constant(_LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Variable(name)
        )

    def _list(self, closing: str) -> tuple[Expression, ...]:
        items = []
        while not self._accept(closing):
            if items:
                self._expect(",")
            items.append(self._expression())
        return tuple(items)

    def _name(self) -> str:
        name = self._next()
        if not name[:1].isalpha():
            raise TemplateError(f"expected a name, found {name!r}")
        return name

    def _expect(self, expected: str) -> str:
        if not self._accept(expected):
            raise TemplateError(f"expected {expected!r}, found {self._next()!r}")
        return expected

    def _accept(self, *expected: str) -> str | None:
        return self._next() if self._tokens and self._tokens[0] in expected else None

    def _next(self) -> str | Constant:
        return self._tokens.popleft() if self._tokens else _END
