"""Compile a constant-folded AST into nested closures. No source code is generated or evaluated."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, is_dataclass
from typing import Any

from tallygrid.llm.chat import syntax as tree
from tallygrid.llm.chat.folding import fold_block
from tallygrid.llm.chat.sandbox import get_function, to_text

Scope = dict[str, Any]

_MESSAGES = tree.Variable("messages")


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the code point spans written by generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        """The text rendered so far."""
        return "".join(self.parts)

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self.parts.append(text)
        self.length += len(text)


Renderer = Callable[[Scope, RenderBuffer], None]


class Template:
    """A compiled template with access to ``messages`` (a list of dicts) and its ``constants``.

    Each loop body has its own scope, which includes a ``loop`` variable with ``index``, ``index0``,
    ``first``, ``last`` and ``length``.
    """

    def __init__(self, source: str, constants: Mapping[str, Any] | None = None):
        self._constants = dict(constants or {})
        self.tree = fold_block(tree.parse(source), dict(self._constants))
        self._whole = _compile_block(self.tree)
        self._sections = _split_at_message_loop(self.tree)

    def render(
        self, messages: list[dict], offset: int = 0, total: int | None = None
    ) -> RenderBuffer:
        """Render a full conversation, or a slice at ``offset`` of one with ``total`` messages.

        Concatenating the output of consecutive slices gives the full rendering. Rendering a slice
        requires a template whose only use of ``messages`` is a single top-level loop.
        """
        scope = {**self._constants, "messages": messages}
        out = RenderBuffer()
        if total in (None, len(messages)):
            self._whole(scope, out)
            return out
        if not self._sections:
            raise tree.TemplateError(f"the template needs all {total} messages at once")
        render_prefix, loop_var, render_body, render_suffix = self._sections
        render_prefix(scope, RenderBuffer() if offset else out)
        _render_loop(loop_var, render_body, messages, offset, total, scope, out)
        if offset + len(messages) == total:
            render_suffix(scope, out)
        return out


def _compile_block(block: tree.Block) -> Renderer:
    renderers = [_compile_statement(statement) for statement in block]

    def render_block(scope: Scope, out: RenderBuffer) -> None:
        for renderer in renderers:
            renderer(scope, out)

    return renderers[0] if len(renderers) == 1 else render_block


def _compile_statement(statement: tree.Statement) -> Renderer:
    match statement:
        case tree.Output(tree.Constant(value)):
            text = to_text(value)
            return lambda scope, out: out.write(text)
        case tree.Output(expression):
            eval_value = _compile_expression(expression)
            return lambda scope, out: out.write(to_text(eval_value(scope)))
        case tree.Assign(name, expression):
            eval_value = _compile_expression(expression)
            return lambda scope, out: scope.update({name: eval_value(scope)})
        case tree.If(test, then, otherwise):
            eval_test = _compile_expression(test)
            render_then = _compile_block(then)
            render_else = _compile_block(otherwise)
            return lambda scope, out: (
                render_then if eval_test(scope) else render_else
            )(scope, out)
        case tree.For(name, expression, block):
            eval_items, render_body = _compile_expression(expression), _compile_block(
                block
            )

            def render_for_loop(scope: Scope, out: RenderBuffer) -> None:
                items = eval_items(scope) or []
                if not isinstance(items, list):
                    raise tree.TemplateError(f"cannot loop over {type(items).__name__}")
                _render_loop(name, render_body, items, 0, len(items), scope, out)

            return render_for_loop
        case tree.Generation(block):
            render_body = _compile_block(block)

            def render_generation(scope: Scope, out: RenderBuffer) -> None:
                start, n_prev_spans = out.length, len(out.spans)
                render_body(scope, out)
                out.spans[n_prev_spans:] = [(start, out.length)]

            return render_generation


def _compile_expression(expression: tree.Expression) -> Callable[[Scope], Any]:
    match expression:
        case tree.Constant(value):
            return lambda scope: value
        case tree.Variable(name):
            return lambda scope: scope.get(name)
        case tree.Apply(name, arguments):
            function = get_function(name)
            operands = [_compile_expression(a) for a in arguments]
            return lambda scope: function(*[operand(scope) for operand in operands])
        case tree.Conditional(test, then, otherwise):
            eval_test, eval_then, eval_else = (
                node and _compile_expression(node) for node in (test, then, otherwise)
            )

            def eval_conditional(scope: Scope) -> Any:
                eval_branch = (
                    eval_then if (test_value := eval_test(scope)) else eval_else
                )
                return eval_branch(scope) if eval_branch else test_value

            return eval_conditional


def _render_loop(
    loop_var: str,
    render_body: Renderer,
    items: list,
    offset: int,
    total: int,
    scope: Scope,
    out: RenderBuffer,
) -> None:
    for i, item in enumerate(items, offset):
        boundary_flags = {"first": i == 0, "last": i == total - 1}
        loop_context = {"index0": i, "index": i + 1, "length": total, **boundary_flags}
        render_body({**scope, "loop": loop_context, loop_var: item}, out)


def _split_at_message_loop(
    block: tree.Block,
) -> tuple[Renderer, str, Renderer, Renderer] | None:
    """Split a block at its ``messages`` loop into prefix, loop variable, body and suffix.

    Returns ``None`` unless the only use of ``messages`` is a single top-level loop.
    """
    references = [
        node for node in _walk(block) if getattr(node, "name", None) == _MESSAGES.name
    ]
    for i, statement in enumerate(block):
        if (
            isinstance(statement, tree.For)
            and statement.items == _MESSAGES
            and len(references) == 1
        ):
            render_prefix, render_body, render_suffix = map(
                _compile_block, (block[:i], statement.body, block[i + 1 :])
            )
            return render_prefix, statement.name, render_body, render_suffix
    return None


def _walk(node: Any) -> Iterator[Any]:
    yield node
    if isinstance(node, tuple) or is_dataclass(node):
        for child in node if isinstance(node, tuple) else vars(node).values():
            yield from _walk(child)
