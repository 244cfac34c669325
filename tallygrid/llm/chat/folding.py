"""Constant folding: evaluate expressions that do not depend on the conversation at compile time."""

from collections.abc import Iterator
from contextlib import suppress
from typing import Any

from tallygrid.llm.chat import syntax as tree
from tallygrid.llm.chat.sandbox import get_function, to_text


def fold_block(block: tree.Block, constants: dict[str, Any]) -> tree.Block:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent constant outputs.

    ``constants`` maps variable names to compile-time values. Assignments update it in place.
    """
    folded = []
    for statement in (
        node for original in block for node in _fold_statement(original, constants)
    ):
        match folded[-1:], statement:
            case [tree.Output(tree.Constant(prev_text))], tree.Output(
                tree.Constant(text)
            ):
                folded[-1] = tree.Output(
                    tree.Constant(to_text(prev_text) + to_text(text))
                )
            case _, tree.Output(tree.Constant("" | None)):
                pass
            case _:
                folded.append(statement)
    return tuple(folded)


def _fold_statement(
    statement: tree.Statement, constants: dict[str, Any]
) -> Iterator[tree.Statement]:
    match statement:
        case tree.Output(value):
            yield tree.Output(_fold_expression(value, constants))
        case tree.Assign(name, value):
            value = _fold_expression(value, constants)
            constants.pop(name, None)
            if isinstance(value, tree.Constant):
                constants[name] = value.value
            yield tree.Assign(name, value)
        case tree.If(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, tree.Constant):
                yield from fold_block(then if test.value else otherwise, constants)
                return
            then_constants = dict(constants)
            sentinel = object()
            branches = fold_block(then, then_constants), fold_block(
                otherwise, constants
            )
            for name in [
                n
                for n in constants
                if then_constants.get(n, sentinel) is not constants[n]
            ]:
                del constants[name]
            yield tree.If(test, *branches)
        case tree.For(name, items, body):
            body_constants = {
                key: value
                for key, value in constants.items()
                if key not in (name, "loop")
            }
            yield tree.For(
                name,
                _fold_expression(items, constants),
                fold_block(body, body_constants),
            )
        case tree.Generation(body):
            yield tree.Generation(fold_block(body, constants))


def _fold_expression(
    expression: tree.Expression | None, constants: dict[str, Any]
) -> tree.Expression | None:
    match expression:
        case tree.Variable(name) if name in constants:
            return tree.Constant(constants[name])
        case tree.Apply(name, arguments):
            function = get_function(name)
            arguments = tuple(_fold_expression(a, constants) for a in arguments)
            if all(isinstance(argument, tree.Constant) for argument in arguments):
                # Defer errors to render time, since the expression may never be evaluated.
                with suppress(tree.TemplateError):
                    return tree.Constant(
                        function(*(argument.value for argument in arguments))
                    )
            return tree.Apply(name, arguments)
        case tree.Conditional(test, then, otherwise):
            test, then, otherwise = (
                _fold_expression(node, constants) for node in (test, then, otherwise)
            )
            if isinstance(test, tree.Constant):
                return (then if test.value else otherwise) or test
            return tree.Conditional(test, then, otherwise)
    return expression
