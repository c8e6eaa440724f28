"""Chat template for rendering turns as text and parsing them back."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.values import make_struct


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``role_open`` + role + ``role_close`` + text + ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of every marker or ``reserved`` string, including a partial match at the end of the
    text. This prevents turn injection, and removing the added backslashes restores the original.
    """

    role_open: str = "<|"
    role_close: str = "|>\n"
    turn_end: str = "</s>\n"
    # Control strings used by other common chat formats.
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters, and cannot hold a backslash"
            )
        end_prefixes = tuple(self.turn_end[: i + 1] for i in range(len(self.turn_end)))
        if self.role_open.endswith(end_prefixes) or self.role_close.endswith(
            end_prefixes
        ):
            raise ValueError(
                "the markers of a role must not run into the marker of a turn's end"
            )

    @property
    def controls(self) -> list[str]:
        markers = self.role_open, self.role_close, self.turn_end, *self.reserved
        return [marker.strip() for marker in markers]

    def escape(self, text: Column) -> Column:
        def build_pattern(control: str) -> str:
            first, *rest = map(re.escape, control)
            return f"{first}(?={''.join(rf'(?:{character}|\z)' for character in rest)})"

        return F.regexp_replace(
            text, "|".join([r"\\", *map(build_pattern, self.controls)]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.?)", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.role_open), self.escape(role), F.lit(self.role_close)
        )

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(self.header(role), self.escape(text), F.lit(self.turn_end))

    def parse(self, formatted_text: Column) -> Column:
        """Parse formatted text into an array of turns with ``role`` and ``text`` fields."""

        def parse_turn(turn: Column) -> Column:
            role_start = len(self.role_open) + 1
            role_end = F.locate(self.role_close, turn, role_start)
            role = F.substring(turn, role_start, role_end - role_start)
            text = F.substr(turn, role_end + len(self.role_close))
            return make_struct(role=self.unescape(role), text=self.unescape(text))

        turns = F.split(formatted_text, re.escape(self.turn_end))
        return F.transform(F.array_remove(turns, ""), parse_turn)
