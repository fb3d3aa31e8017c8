"""Declarative chat templates: turn delimiters, loss flags and the allowed order of roles."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class RoleFormat:
    """The delimiters around a turn's text, and whether the text and closing delimiter are included in the loss."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class State:
    """A state machine node: the transition for each allowed role, and the prefix emitted before the next turn."""

    moves: Mapping[str, str]
    lead: str = ""
    may_end: bool = True


@dataclass(frozen=True)
class Template:
    """A chat format.

    ``states`` is a finite-state machine over roles, which starts in the first state. A role missing from
    ``roles`` falls back to the ``other`` format, with its name substituted for ``{role}``. ``controls`` are
    the strings that must never appear inside a turn's text. Every closing delimiter must contain one, and
    no control string may end with a prefix of another.
    """

    roles: Mapping[str, RoleFormat]
    other: RoleFormat
    states: Mapping[str, State]
    controls: Sequence[str]

    def __post_init__(self):
        if not 0 < len(self.states) <= 26:
            raise ValueError("A template has 1 to 26 states")
        if unknown_states := {
            target for state in self.states.values() for target in state.moves.values()
        } - set(self.states):
            raise ValueError(
                f"Moves lead to undeclared states: {sorted(unknown_states)}"
            )
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string has at least two characters, and no backslash"
            )
        if self.other.opening.count("{role}") != 1 or self.other.opening.endswith(
            "{role}"
        ):
            raise ValueError(
                "The opening for other roles needs {role} once, and a mark behind it"
            )
        for role_format in (*self.roles.values(), self.other):
            if not any(control in role_format.closing for control in self.controls):
                raise ValueError(
                    f"The closing mark {role_format.closing!r} holds no control string"
                )
        suffixes = tuple(
            control[start:]
            for control in self.controls
            for start in range(1, len(control))
        )
        if any(control.startswith(suffixes) for control in self.controls):
            raise ValueError("Control strings overlap")


def build_alternating_states(lead: str = "") -> dict[str, State]:
    """Build states for an optional system turn, then alternating user/assistant turns; ``lead`` prefixes each exchange."""
    return {
        "start": State({"system": "instructed", "user": "asked"}, lead, may_end=False),
        "instructed": State({"user": "asked"}, may_end=False),
        "asked": State({"assistant": "answered"}),
        "answered": State({"user": "asked"}, lead),
    }


INSTRUCT = Template(
    roles={
        "system": RoleFormat("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": RoleFormat("[INST] ", " [/INST]"),
        "assistant": RoleFormat(" ", "</s>", loss=True),
    },
    other=RoleFormat("[ROLE]{role}[TEXT]", "[/ROLE]"),
    states=build_alternating_states("<s>"),
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ROLE]",
        "[TEXT]",
        "[/ROLE]",
    ),
)

CHATML = Template(
    roles={
        "system": RoleFormat("<|im_start|>system\n", "<|im_end|>\n"),
        "user": RoleFormat("<|im_start|>user\n", "<|im_end|>\n"),
        "assistant": RoleFormat(
            "<|im_start|>assistant\n", "<|im_end|>\n", loss=True, closing_loss=True
        ),
    },
    other=RoleFormat("<|im_start|><|im_sep|>{role}<|im_sep|>", "<|im_end|>\n"),
    states=build_alternating_states(),
    controls=("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
)
