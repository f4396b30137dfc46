"""Chat templates that define turn markers, allowed role transitions and loss masking."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Role:
    """A state in the turn-order state machine, with its turn markers and allowed next roles."""

    opener: str
    closer: str
    followers: tuple[str, ...]
    loss: bool = False
    may_end: bool = False


class Template:
    """A chat format definition. A conversation must begin with one of the roles in ``first``.

    An undeclared role is rendered as ``other[0] role other[1] text other[2]``, so no turn is dropped.
    With ``loss_on_closer``, the loss also covers closing markers, so the model learns to end its turns.

    Text is escaped by inserting a backslash after the first character of each marker and each string in ``reserved``,
    and doubling existing backslashes. This prevents turn injection and is fully reversible.
    """

    def __init__(
        self,
        roles: Mapping[str, Role],
        first: tuple[str, ...],
        other: tuple[str, str, str],
        reserved: tuple[str, ...] = (),
        loss_on_closer: bool = False,
    ):
        self.roles = dict(roles)
        self.first = first
        self.other = other
        self.loss_on_closer = loss_on_closer
        openers = [other[0], *(role.opener for role in roles.values())]
        self.controls = sorted(
            {*openers, *other, *reserved, *(role.closer for role in roles.values())}
        )
        _validate_markers(openers, self.controls)
        if not {
            *first,
            *(name for role in roles.values() for name in role.followers),
        } <= set(roles):
            raise ValueError("A template may only lead to roles that it declares")
        self._role_opened_by = {role.opener: name for name, role in roles.items()}
        self._opener = re.compile("|".join(map(re.escape, openers)))
        start_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.controls
        )
        self._needs_backslash = re.compile("|".join([r"\\", *start_patterns]))

    def fault(self, state: str | None, role: str) -> str | None:
        """Return why ``role`` cannot follow ``state`` (the previous role, or None at the start), or None if it can.

        The state machine advances to ``role`` either way, so faults neither mask each other nor cascade.
        """
        if role not in self.roles:
            return "unknown_role"
        if state is None:
            return None if role in self.first else "bad_start"
        return (
            None
            if state not in self.roles or role in self.roles[state].followers
            else "out_of_order"
        )

    def accepts(self, state: str) -> bool:
        return state in self.roles and self.roles[state].may_end

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Render a turn as its opener, escaped text and closer, each paired with its loss flag."""
        prefix, separator, suffix = self.other
        role_spec = self.roles.get(role) or Role(
            prefix + self.escape(role) + separator, suffix, ()
        )
        closer_has_loss = role_spec.loss and self.loss_on_closer
        return [
            (role_spec.opener, False),
            (self.escape(text), role_spec.loss),
            (role_spec.closer, closer_has_loss),
        ]

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted turns into their roles and original texts, using only the markers."""
        offset = 0

        def read_until(marker: str) -> str:
            nonlocal offset
            start, end = offset, formatted.index(marker, offset)
            offset = end + len(marker)
            return self.unescape(formatted[start:end])

        while offset < len(formatted):
            if not (opener_match := self._opener.match(formatted, offset)):
                raise ValueError(f"No turn begins at character {offset}")
            offset, role = opener_match.end(), self._role_opened_by.get(opener_match[0])
            if role is None:
                yield read_until(self.other[1]), read_until(self.other[2])
            else:
                yield role, read_until(self.roles[role].closer)

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


def _validate_markers(openers: list[str], markers: list[str]) -> None:
    if len(set(openers)) < len(openers):
        raise ValueError("Each role needs an opener of its own")
    for marker in markers:
        if len(marker) < 2 or "\\" in marker:
            raise ValueError(
                f"The marker {marker!r} needs two or more characters and no backslash"
            )
        for other in markers:
            suffix_overlaps = any(
                other.startswith(marker[start:]) for start in range(1, len(marker))
            )
            if suffix_overlaps or other != marker and other in marker:
                raise ValueError(f"The markers {marker!r} and {other!r} can overlap")


INSTRUCT = Template(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", followers=("user",)),
        "user": Role("[INST]", "[/INST]", followers=("assistant",)),
        "assistant": Role(
            "<s>", "</s>", followers=("user", "tool"), loss=True, may_end=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", followers=("assistant", "tool")),
    },
    first=("system", "user"),
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
)
