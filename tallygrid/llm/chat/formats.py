"""Chat formats: a template plus the control strings that must be escaped in message content."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from tallygrid.llm.chat.compiler import Template


@dataclass(frozen=True)
class ChatFormat:
    """A chat template's source, control strings and constants."""

    source: str
    control_strings: Sequence[str]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if not self.control_strings or any(
            len(c) < 2 or "\\" in c for c in self.control_strings
        ):
            raise ValueError(
                "control strings need two or more characters and no backslash"
            )

    def compile(self) -> Template:
        """Parse, constant-fold and compile the template."""
        return Template(self.source, self.constants)

    def escape(self, text: str) -> str:
        """Escape each control string by inserting a backslash after its first character.

        A backslash that already follows such a character is doubled. All others are unchanged.
        """
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return self._escaped.sub(r"\1", text)

    @cached_property
    def _to_escape(self) -> re.Pattern:
        patterns = (
            rf"{re.escape(c[0])}(?=\\|{re.escape(c[1:])})" for c in self.control_strings
        )
        return re.compile("|".join(patterns))

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile(
            "(" + "|".join(re.escape(c[0]) for c in self.control_strings) + r")\\"
        )


INSTRUCT = ChatFormat(
    """
    {{- bos_token -}}
    {%- for message in messages -%}
        {%- if message.role == 'user' -%}
            {{ '[INST] ' ~ message.text ~ ' [/INST]' }}
        {%- elif message.role == 'assistant' -%}
            {{ ' ' }}
            {%- generation -%}
                {{ message.text }}{{ eos_token if learn_to_stop }}
            {%- endgeneration -%}
            {{ eos_token if not learn_to_stop }}
        {%- else -%}
            {{ '[ROLE]' ~ message.role ~ '[/ROLE] ' ~ message.text ~ eos_token }}
        {%- endif -%}
    {%- endfor -%}
    """,
    control_strings=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    constants={"bos_token": "<s>", "eos_token": "</s>", "learn_to_stop": False},
)

_INSTRUCT_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|(?:\[ROLE\](?P<role>.*?)\[/ROLE\])? (?P<text>.*?)</s>",
    re.DOTALL,
)


def parse_instruct(text: str) -> list[tuple[str, str]]:
    """Parse a full or partial :data:`INSTRUCT` conversation into ``(role, text)`` turns."""
    text = text.removeprefix("<s>")
    position = 0
    turns = []
    while position < len(text):
        if not (match := _INSTRUCT_TURN.match(text, position)):
            raise ValueError(f"no turn starts at position {position}")
        if match["user"] is not None:
            role, content = "user", match["user"]
        else:
            role = "assistant" if match["role"] is None else match["role"]
            content = match["text"]
        turns.append((INSTRUCT.unescape(role), INSTRUCT.unescape(content)))
        position = match.end()
    return turns
