"""A compiler for chat templates written in a small, sandboxed subset of Jinja.

The source is parsed into a syntax tree. Constant folding then evaluates expressions that depend
only on the template's constants, eliminates dead branches and merges adjacent literals. The folded
tree is compiled into nested closures, which tasks call for each conversation.

A template has one top-level `{% for message in messages %}` loop. It may use `{{ value }}`,
`{% if %}` with `elif` and `else`, `{# comments #}`, a `-` next to a delimiter to trim whitespace,
and `{% generation %}` around the text to train on. Values are string and integer literals,
`true`, `false`, constants, `message.role`, `message.content`, `loop.index0`, `loop.index`,
`loop.length`, `loop.first` and `loop.last`. They combine with `or`, `and`, `not`, `==`, `!=`, `in`,
`+`, `~`, `%`, parentheses, and the filters `trim`, `lower`, `upper` and `capitalize`.

No other names, calls or loops are allowed, so an untrusted template can only produce text, in time
linear in the conversation length. Template text is written verbatim, and all values from the
conversation are escaped.
"""

from __future__ import annotations

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_TOKEN = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[\w.]+|[=!]=|\S""", re.DOTALL
)

_FILTERS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
}
_OPERATIONS: dict[str, Callable[..., Any]] = _FILTERS | {
    "or": lambda left, right: left or right,
    "and": lambda left, right: left and right,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "in": lambda item, container: item in container,
    "+": operator.add,
    "~": lambda left, right: f"{left}{right}",
    "%": lambda left, right: operator.index(left) % right,
}
# Operators from lowest to highest precedence.
_PRECEDENCE = (("or",), ("and",), ("not",), ("==", "!=", "in"), ("+",), ("~",), ("%",))
_MESSAGE_FIELDS = ("role", "content")
_LOOP_FIELDS: dict[str, Callable[[RenderState], Any]] = {
    "loop.index0": lambda state: state.index,
    "loop.index": lambda state: state.index + 1,
    "loop.length": lambda state: state.n_turns,
    "loop.first": lambda state: state.index == 0,
    "loop.last": lambda state: state.index == state.n_turns - 1,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


@dataclass(frozen=True)
class Constant:
    value: str | int | bool


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Operation:
    symbol: str
    operands: tuple[Expression, ...]


@dataclass(frozen=True)
class Write:
    value: Expression


@dataclass(frozen=True)
class Branch:
    condition: Expression
    then: tuple[Statement, ...]
    otherwise: tuple[Statement, ...]


@dataclass(frozen=True)
class Generation:
    body: tuple[Statement, ...]


Expression = Constant | Name | Operation
Statement = Write | Branch | Generation


@dataclass(frozen=True)
class SyntaxTree:
    """The statements before, inside and after the message loop."""

    prologue: tuple[Statement, ...]
    turn: tuple[Statement, ...]
    epilogue: tuple[Statement, ...]


@dataclass
class RenderState:
    """The current turn and the output rendered so far."""

    index: int
    n_turns: int
    role: str = ""
    content: str = ""
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Renderer = Callable[
    [Iterable[tuple[str, str]], int, int], tuple[str, list[tuple[int, int]]]
]


def compile_template(
    source: str, constants: Mapping[str, str | int | bool], escape: Callable[[str], str]
) -> Renderer:
    """Compile a template into a renderer that returns text and generation spans, in code points.

    The renderer takes (role, content) pairs, the index of the first pair and the total turn count,
    so rendering a conversation in consecutive chunks gives the same text as rendering it at once.
    """
    tree = fold(parse(source), constants)
    render_prologue, render_turn, render_epilogue = (
        _compile_block(block, escape)
        for block in (tree.prologue, tree.turn, tree.epilogue)
    )

    def render(turns: Iterable[tuple[str, str]], first_index: int, n_turns: int):
        state = RenderState(first_index, n_turns)
        if first_index == 0:
            render_prologue(state)
        for state.role, state.content in turns:
            render_turn(state)
            state.index += 1
        if state.index == n_turns:
            render_epilogue(state)
        return "".join(state.pieces), state.generated

    return render


def parse(source: str) -> SyntaxTree:
    """Parse a template into a syntax tree, normalising the loop variable's name to `message`."""
    return _Parser(source).template()


class _Parser:
    def __init__(self, source: str) -> None:
        segments = _TAG.split(source)
        texts, tags = segments[::2], segments[1::2]
        if any(re.search(r"\{[{%#]", text) for text in texts):
            raise TemplateError("a tag is not closed")
        for index, tag in enumerate(tags):
            texts[index] = texts[index].rstrip() if tag[2] == "-" else texts[index]
            texts[index + 1] = (
                texts[index + 1].lstrip() if tag[-3] == "-" else texts[index + 1]
            )
        self._pieces = deque(zip(texts, [*tags, "{% end %}"], strict=True))
        self._tokens: deque[str] = deque()
        self._variable: str | None = None

    def template(self) -> SyntaxTree:
        prologue, _ = self._block("for")
        self._variable = self._next()
        self._expect("in", "messages")
        turn, _ = self._block("endfor")
        self._variable = None
        epilogue, _ = self._block("end")
        if self._pieces:
            raise TemplateError("unexpected tag 'end'")
        return SyntaxTree(prologue, turn, epilogue)

    def _block(self, *end_tags: str) -> tuple[tuple[Statement, ...], str]:
        """Parse up to one of `end_tags` and return the statements and the matched keyword."""
        statements: list[Statement] = []
        while True:
            if self._tokens:
                raise TemplateError(f"unexpected {self._tokens[0]!r}")
            text, tag = self._pieces.popleft()
            statements.append(Write(Constant(text)))
            if tag.startswith("{#"):
                continue
            self._tokens = deque(_TOKEN.findall(tag[2:-2].strip("-")))
            if tag.startswith("{{"):
                statements.append(Write(self._expression()))
            elif (keyword := self._next()) in end_tags:
                return tuple(statements), keyword
            elif keyword == "if":
                statements.append(self._branch())
            elif keyword == "generation":
                statements.append(Generation(self._block("endgeneration")[0]))
            else:
                raise TemplateError(
                    f"found {keyword!r} while looking for {' or '.join(end_tags)}"
                )

    def _branch(self) -> Branch:
        condition = self._expression()
        then, end_tag = self._block("elif", "else", "endif")
        if end_tag == "elif":
            return Branch(condition, then, (self._branch(),))
        return Branch(
            condition, then, self._block("endif")[0] if end_tag == "else" else ()
        )

    def _expression(self, level: int = 0) -> Expression:
        if level == len(_PRECEDENCE):
            return self._filtered()
        if _PRECEDENCE[level] == ("not",):
            if self._accept("not"):
                return Operation("not", (self._expression(level),))
            return self._expression(level + 1)
        left = self._expression(level + 1)
        while symbol := self._accept(*_PRECEDENCE[level]):
            left = Operation(symbol, (left, self._expression(level + 1)))
        return left

    def _filtered(self) -> Expression:
        value = self._atom()
        while self._accept("|"):
            if (name := self._next()) not in _FILTERS:
                raise TemplateError(f"no such filter: {name}")
            value = Operation(name, (value,))
        return value

    def _atom(self) -> Expression:
        token = self._next()
        if token == "(":
            inner = self._expression()
            self._expect(")")
            return inner
        if len(token) > 1 and token[0] in "'\"":
            return Constant(ast.literal_eval(token.replace("\n", r"\n")))
        if token.isdecimal():
            return Constant(int(token))
        variable, _, attribute = token.partition(".")
        if variable == self._variable and attribute in _MESSAGE_FIELDS:
            return Name(f"message.{attribute}")
        if token.isidentifier() or (self._variable and token in _LOOP_FIELDS):
            return Name(token)
        raise TemplateError(f"{token!r} is not available here")

    def _accept(self, *symbols: str) -> str | None:
        return self._next() if self._tokens and self._tokens[0] in symbols else None

    def _expect(self, *symbols: str) -> None:
        if not all(self._accept(symbol) for symbol in symbols):
            raise TemplateError(f"expected {' '.join(symbols)!r}")

    def _next(self) -> str:
        if not self._tokens:
            raise TemplateError("a tag ends too early")
        return self._tokens.popleft()


def fold(tree: SyntaxTree, constants: Mapping[str, str | int | bool]) -> SyntaxTree:
    """Constant-fold the tree, evaluating everything that does not depend on the conversation."""
    if not all(isinstance(value, str | int) for value in constants.values()):
        raise TemplateError("constants must be strings, integers or booleans")
    env = {"true": True, "false": False, **constants}
    return SyntaxTree(
        *(_fold_block(b, env) for b in (tree.prologue, tree.turn, tree.epilogue))
    )


def _fold_block(
    block: Iterable[Statement], env: Mapping[str, Any]
) -> tuple[Statement, ...]:
    folded: list[Statement] = []
    for statement in (
        result for node in block for result in _fold_statement(node, env)
    ):
        match folded[-1:], statement:
            case [Write(Constant(previous_text))], Write(Constant(text)):
                folded[-1] = Write(Constant(previous_text + text))
            case _:
                folded.append(statement)
    return tuple(folded)


def _fold_statement(
    statement: Statement, env: Mapping[str, Any]
) -> tuple[Statement, ...]:
    match statement:
        case Write(value):
            return _split_into_writes(_fold_expression(value, env))
        case Generation(body):
            return (Generation(_fold_block(body, env)),)
    condition = _fold_expression(statement.condition, env)
    then = _fold_block(statement.then, env)
    otherwise = _fold_block(statement.otherwise, env)
    if isinstance(condition, Constant):
        return then if condition.value else otherwise
    return (Branch(condition, then, otherwise),)


def _fold_expression(expression: Expression, env: Mapping[str, Any]) -> Expression:
    match expression:
        case Name(name) if name.isidentifier():
            if name not in env:
                raise TemplateError(f"no such constant: {name}")
            return Constant(env[name])
        case Operation(symbol, operands):
            operands = tuple(_fold_expression(operand, env) for operand in operands)
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(
                    _OPERATIONS[symbol](*(operand.value for operand in operands))
                )
            if symbol in ("and", "or") and isinstance(operands[0], Constant):
                return (
                    operands[1]
                    if bool(operands[0].value) == (symbol == "and")
                    else operands[0]
                )
            return Operation(symbol, operands)
    return expression


def _split_into_writes(value: Expression) -> tuple[Write, ...]:
    """Split a concatenation into one write per operand, so template literals are not escaped."""
    match value:
        case Constant(constant):
            return (Write(Constant(str(constant))),) if constant != "" else ()
        case Operation("~" | "+", (left, right)) if _is_text(value):
            return _split_into_writes(left) + _split_into_writes(right)
    return (Write(value),)


def _is_text(value: Expression) -> bool:
    match value:
        case Constant(constant):
            return isinstance(constant, str)
        case Name(name):
            return name not in _LOOP_FIELDS
        case Operation("+", operands):
            return all(map(_is_text, operands))
    return value.symbol == "~" or value.symbol in _FILTERS


def _compile_block(
    block: Iterable[Statement], escape: Callable[[str], str]
) -> Callable[[RenderState], None]:
    steps = [_compile_statement(statement, escape) for statement in block]

    def render_block(state: RenderState) -> None:
        for step in steps:
            step(state)

    return steps[0] if len(steps) == 1 else render_block


def _compile_statement(
    statement: Statement, escape: Callable[[str], str]
) -> Callable[[RenderState], None]:
    match statement:
        case Write(Constant(text)):
            return lambda state: state.write(text)
        case Write(value):
            evaluate = _compile_expression(value)
            return lambda state: state.write(escape(str(evaluate(state))))
        case Branch(condition, then, otherwise):
            predicate = _compile_expression(condition)
            then_fn = _compile_block(then, escape)
            else_fn = _compile_block(otherwise, escape)
            return lambda state: then_fn(state) if predicate(state) else else_fn(state)
    render_body = _compile_block(statement.body, escape)

    def render_generation(state: RenderState) -> None:
        start = state.length
        n_prior_spans = len(state.generated)
        render_body(state)
        state.generated[n_prior_spans:] = [(start, state.length)]

    return render_generation


def _compile_expression(expression: Expression) -> Callable[[RenderState], Any]:
    match expression:
        case Constant(value):
            return lambda state: value
        case Name(name):
            return _LOOP_FIELDS.get(name) or operator.attrgetter(
                name.removeprefix("message.")
            )
    operation = _OPERATIONS[expression.symbol]
    operands = [_compile_expression(operand) for operand in expression.operands]
    return lambda state: operation(*[operand(state) for operand in operands])
