"""The allowlist of operators and filters available to templates.

Values are strings, integers, booleans, none, lists and dictionaries. ``a.b`` looks up a key, never
a Python attribute. Function calls are not supported, and loops only iterate over existing values.
"""

import json
import operator
from collections.abc import Callable
from typing import Any

from tallygrid.llm.chat.syntax import TemplateError


def to_text(value: Any) -> str:
    """Convert a value to a string. None, including the result of a missing key, renders as empty."""
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    is_index = isinstance(container, list | str) and isinstance(key, int)
    return (
        container[key] if is_index and -len(container) <= key < len(container) else None
    )


_FUNCTIONS: dict[str, Callable] = {
    "[]": _get_item,
    "[,]": lambda *items: list(items),
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: to_text(left) + to_text(right),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "default": lambda value, fallback: fallback if value is None else value,
    "join": lambda items, separator="": to_text(separator).join(map(to_text, items)),
    "length": len,
    "lower": lambda value: to_text(value).lower(),
    "replace": lambda value, old, new: to_text(value).replace(old, new),
    "title": lambda value: to_text(value).title(),
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "trim": lambda value: to_text(value).strip(),
    "upper": lambda value: to_text(value).upper(),
}


def get_function(name: str) -> Callable:
    """Return the named operator or filter, wrapped to raise :class:`TemplateError` on misuse."""
    if name not in _FUNCTIONS:
        raise TemplateError(f"unknown filter {name!r}")
    function = _FUNCTIONS[name]

    def wrapper(*args: Any) -> Any:
        try:
            return function(*args)
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"cannot apply {name!r}: {error}") from None

    return wrapper
