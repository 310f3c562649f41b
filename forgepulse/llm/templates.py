"""A compiler for chat templates: parse to a syntax tree, fold constants, generate closures.

A template is text with ``{{ expression }}`` outputs and these statements::

    {% for message in messages %} ... {% endfor %}           exactly once
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}                 text included in the training loss

A dash inside a tag delimiter, as in ``{%-``, strips the whitespace on that side, and ``{# #}`` is
a comment. Expressions support strings, integers, template constants, the fields in ``FIELDS``,
the functions in ``FUNCTIONS``, ``+ - %``, comparisons, ``in``, ``and``, ``or``, ``not`` and
``a if b else c``. All other syntax is rejected, and nothing is passed to ``eval``, so a template
cannot access Python objects. Templates see one message at a time, so any slice of a conversation
can be rendered independently.
"""

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

FIELDS = {
    "message.role": lambda turn: turn.role,
    "message.content": lambda turn: turn.content,
    "loop.index": lambda turn: turn.position + 1,
    "loop.length": lambda turn: turn.total,
    "loop.first": lambda turn: turn.position == 0,
    "loop.last": lambda turn: turn.position == turn.total - 1,
}
FUNCTIONS = {"trim": str.strip, "lower": str.lower, "upper": str.upper, "length": len}

_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    # Integers only, since % on a string would allow formatting to an unbounded width.
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}
_TAG_PATTERN = re.compile(r"({{.*?}}|{%.*?%}|{#.*?#})", re.DOTALL)
_WHITESPACE_CONTROL_PATTERN = re.compile(r"\s*({[{%#])-|-([}%#]})\s*")


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a construct the sandbox does not allow."""


class Turn(NamedTuple):
    """A message with its zero-based ``position`` and the conversation's ``total`` message count."""

    role: str
    content: str
    position: int
    total: int


@dataclass
class RenderBuffer:
    """Rendered text and the code point ranges of its generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Renderer = Callable[[Turn, RenderBuffer], None]


@dataclass(frozen=True)
class Constant:
    value: str | int


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Conditional:
    """An ``if`` whose branches are either both expressions or both blocks."""

    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Block:
    """A sequence of nodes. Expression nodes are written to the render buffer."""

    nodes: tuple


@dataclass(frozen=True)
class Generation:
    body: Block


@dataclass(frozen=True)
class Loop:
    body: Block


Node = Constant | Field | Call | Conditional | Block | Generation | Loop


def compile_template(
    source: str, constants: Mapping[str, str | int], control_strings: Sequence[str]
) -> Renderer:
    """Compile a template into a function that renders one turn.

    Text before the loop is rendered with the first turn, and text after it with the last.
    Template literals are trusted. Values computed from a message are escaped so that they contain
    none of the ``control_strings``; :func:`unescape` restores them.
    """
    nodes = fold(parse(source, constants)).nodes
    loop_indices = [index for index, node in enumerate(nodes) if isinstance(node, Loop)]
    if len(loop_indices) != 1:
        raise TemplateError("a template needs exactly one loop over the messages")
    [loop_index], empty_block = loop_indices, Block(())
    prefix = Conditional(Field("loop.first"), Block(nodes[:loop_index]), empty_block)
    suffix = Conditional(
        Field("loop.last"), Block(nodes[loop_index + 1 :]), empty_block
    )
    return _writer(
        Block((prefix, nodes[loop_index].body, suffix)), make_escaper(control_strings)
    )


def make_escaper(control_strings: Sequence[str]) -> Callable[[str], str]:
    """Return a function that escapes backslashes and control strings.

    It doubles each backslash and inserts one after the first character of each control string.
    """
    if any(len(control) < 2 or "\\" in control for control in control_strings):
        raise TemplateError(
            "a control string has two characters or more, and no backslash"
        )
    control_patterns = (
        f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in control_strings
    )
    pattern = re.compile("|".join([r"\\", *control_patterns]))
    return lambda text: pattern.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse(source: str, constants: Mapping[str, str | int]) -> Block:
    """Parse a template into a syntax tree."""
    tokens = deque(
        filter(
            None, _TAG_PATTERN.split(_WHITESPACE_CONTROL_PATTERN.sub(r"\1\2", source))
        )
    )
    constants = {"true": True, "false": False, **constants}

    def parse_expression_text(text: str, scopes: tuple) -> Node:
        try:
            tree = ast.parse(text.strip(), mode="eval").body
        except SyntaxError as error:
            raise TemplateError(f"cannot read the expression {text!r}") from error
        return _parse_expression(tree, constants, FIELDS if Loop in scopes else {})

    def parse_block(scopes: tuple, *end_tags: str) -> tuple[Block, str]:
        nodes = []
        while tokens:
            token = tokens.popleft()
            if not _TAG_PATTERN.fullmatch(token):
                if re.search("{[{%#]", token):
                    raise TemplateError(f"a tag is not closed in {token!r}")
                nodes.append(Constant(token))
            elif token.startswith("{{"):
                nodes.append(parse_expression_text(token[2:-2], scopes))
            elif token.startswith("{%"):
                tag = token[2:-2].strip()
                if ("elif" if tag.startswith("elif ") else tag) in end_tags:
                    return Block(tuple(nodes)), tag
                nodes.append(parse_statement(tag, scopes))
        if end_tags:
            raise TemplateError(f"{end_tags[-1]} is missing")
        return Block(tuple(nodes)), ""

    def parse_statement(tag: str, scopes: tuple) -> Node:
        if tag.split() == ["for", "message", "in", "messages"] and not scopes:
            return Loop(parse_block((Loop,), "endfor")[0])
        if tag == "generation" and scopes == (Loop,):
            return Generation(parse_block((Loop, Generation), "endgeneration")[0])
        if not tag.startswith("if "):
            raise TemplateError(f"{tag!r} is not allowed here")
        test = parse_expression_text(tag.removeprefix("if "), scopes)
        then, end_tag = parse_block(scopes, "elif", "else", "endif")
        if end_tag.startswith("elif"):
            return Conditional(
                test,
                then,
                Block((parse_statement(end_tag.removeprefix("el"), scopes),)),
            )
        return Conditional(
            test,
            then,
            parse_block(scopes, "endif")[0] if end_tag == "else" else Block(()),
        )

    return parse_block(())[0]


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent literals."""
    match node:
        case Call(function, arguments):
            arguments = tuple(map(fold, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Call(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(str(error)) from error
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test), Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Generation(body) | Loop(body):
            return type(node)(fold(body))
        case Block(nodes):
            outputs = (
                part for child in nodes for part in _iter_output_nodes(fold(child))
            )
            merged = []
            for is_literal, group in groupby(
                outputs, lambda part: isinstance(part, Constant)
            ):
                merged += (
                    [Constant("".join(str(part.value) for part in group))]
                    if is_literal
                    else group
                )
            return Block(tuple(merged))
    return node


def _iter_output_nodes(node: Node) -> Iterator[Node]:
    """Flatten a folded node into output nodes, separating template literals from message data."""
    match node:
        case Block(nodes):
            yield from nodes
        case Call(operator.add, arguments) if _is_string_expression(node):
            for argument in arguments:
                yield from _iter_output_nodes(argument)
        case Conditional(test, then, otherwise) if not isinstance(then, Block):
            yield Conditional(test, fold(Block((then,))), fold(Block((otherwise,))))
        case _:
            yield node


def _is_string_expression(expression: Node) -> bool:
    match expression:
        case Constant(value):
            return isinstance(value, str)
        case Field(name):
            return name.startswith("message.")
        case Call(operator.add, (first, _)) | Conditional(_, first, _):
            return _is_string_expression(first)
    return expression.function in (str.strip, str.lower, str.upper)


def _parse_expression(tree: ast.expr, constants: Mapping, fields: Mapping) -> Node:
    """Convert a Python AST expression to a template node, rejecting unsupported syntax."""

    def parse_children(*children: ast.expr) -> tuple:
        return tuple(_parse_expression(child, constants, fields) for child in children)

    match tree:
        case ast.Constant(str() | int() as value):
            return Constant(value)
        case ast.Name(name) if name in constants:
            return Constant(constants[name])
        case ast.Attribute(ast.Name(namespace), name) if (
            f"{namespace}.{name}" in fields
        ):
            return Field(f"{namespace}.{name}")
        case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
            return Call(FUNCTIONS[name], parse_children(argument))
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return Call(_OPERATORS[type(op)], parse_children(left, right))
        case ast.UnaryOp(ast.Not(), operand):
            return Call(operator.not_, parse_children(operand))
        case ast.IfExp(test, then, otherwise):
            return Conditional(*parse_children(test, then, otherwise))
        case ast.BoolOp(op, [head, *tail]):
            first, rest = parse_children(
                head, ast.BoolOp(op, tail) if len(tail) > 1 else tail[0]
            )
            return Conditional(
                first, *((rest, first) if isinstance(op, ast.And) else (first, rest))
            )
    raise TemplateError(f"{ast.unparse(tree)!r} is not allowed here")


def _compile_expression(expression: Node) -> Callable[[Turn], str | int]:
    match expression:
        case Constant(value):
            return lambda turn: value
        case Field(name):
            return FIELDS[name]
        case Call(function, arguments):
            operands = list(map(_compile_expression, arguments))
            return lambda turn: function(*[operand(turn) for operand in operands])
    condition, then, otherwise = map(_compile_expression, vars(expression).values())
    return lambda turn: then(turn) if condition(turn) else otherwise(turn)


def _writer(node: Node, escape: Callable[[str], str]) -> Renderer:
    match node:
        case Constant(text):
            return lambda turn, buffer: buffer.write(text)
        case Conditional(test, then, otherwise):
            condition = _compile_expression(test)
            render_then = _writer(then, escape)
            render_else = _writer(otherwise, escape)
            return lambda turn, buffer: (
                render_then if condition(turn) else render_else
            )(turn, buffer)
        case Block(nodes) | Generation(Block(nodes)):
            renderers = [_writer(child, escape) for child in nodes]
            is_generation = isinstance(node, Generation)

            def render_block(turn: Turn, buffer: RenderBuffer) -> None:
                start = buffer.length
                for render in renderers:
                    render(turn, buffer)
                if is_generation:
                    buffer.loss_spans.append((start, buffer.length))

            return render_block
    evaluate = _compile_expression(node)
    return lambda turn, buffer: buffer.write(escape(str(evaluate(turn))))
