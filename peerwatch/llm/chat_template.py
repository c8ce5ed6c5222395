"""A chat template that delimits turns with markers and can be parsed back losslessly."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

Turn = tuple[str, str]
"""A (role, text) pair."""

# Opening and closing markers for each standard role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Markers for known roles, plus three fallback markers to delimit other roles' names and texts.

    Role names and texts are escaped by doubling backslashes and inserting one after the first
    character of every marker or `reserved` string. This is reversible and prevents text from being
    parsed as a marker.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    reserved: Sequence[str] = ()

    @cached_property
    def control_strings(self) -> list[str]:
        pairs = self.markers.values()
        return list(
            dict.fromkeys([*(marker for pair in pairs for marker in pair), *self.other])
        )

    @cached_property
    def _any_marker(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.control_strings))})")

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in (*self.control_strings, *self.reserved):
            text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int, int]]]:
        """Return the rendered string and each turn's (text start, text end, turn end) offsets."""
        segments, spans, length = [], [], 0
        before_name, after_name, after_text = self.other
        for role, text in turns:
            if role in self.markers:
                opener, closer = self.markers[role]
            else:
                opener = f"{before_name}{self.escape(role)}{after_name}"
                closer = after_text
            segments.append(f"{opener}{self.escape(text)}{closer}")
            start = length + len(opener)
            length = length + len(segments[-1])
            spans.append((start, length - len(closer), length))
        return "".join(segments), spans

    def parse(self, rendered: str) -> Iterator[Turn]:
        """Parse a string produced by `render` back into its original turns."""
        role_by_opener = {opener: role for role, (opener, _) in self.markers.items()}
        segments = self._any_marker.split(rendered)
        for before, marker, after in zip(segments[::2], segments[1::2], segments[2::2]):
            if marker in role_by_opener:
                yield role_by_opener[marker], self.unescape(after)
            elif marker == self.other[1]:
                yield self.unescape(before), self.unescape(after)
