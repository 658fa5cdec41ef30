"""Convert a chat service's event log into training texts with loss masks.

An event has `conv_id`, `turn` (the message's position in the conversation), `message_id`, `seq` (the event's position
in the log), `kind`, `role` and `text`. Edits may also have `edit_start` and `edit_end`. The event kinds are:

- `message`, or null: sets the message to this text.
- `delta`: appends the text, as in a streamed response.
- `edit`: replaces code points [edit_start, edit_end) with the text; missing bounds default to the message boundaries.
- `regenerate`: discards the current response and starts a new one with this text.
- `delete`: marks the message as deleted until it is set or regenerated again.

Events of any other kind, such as ratings, are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.llm.frames import map_rows
from stopclock.llm.spans import Span
from stopclock.llm.texts import clean_text

TURNS_PER_PART = 256

_ESCAPED = re.compile(r"\\\{([0-9a-f]+)\}")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, newline, text, `closing`, newline.

    In roles and texts, backslashes and the first character of either marker are escaped as `\\{hex code point}`,
    as are newlines in roles. This prevents content from opening or closing a turn.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = self.opening, self.closing
        if not all(
            re.fullmatch(r"[^\\{}0-9a-f\n][^\\\n]*", marker) for marker in markers
        ):
            raise ValueError(
                "A marker can't hold backslashes or line breaks, or begin like a part of an escape."
            )
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "A marker's first character can't recur in a marker, or a text could end in half of one."
            )

    def escape(self, text: str) -> str:
        """Escape backslashes and turn markers in the text."""
        pattern = rf"\\|{re.escape(self.opening)}|{re.escape(self.closing)}"
        return re.sub(
            pattern, lambda match: f"\\{{{ord(match[0][0]):x}}}{match[0][1:]}", text
        )

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of `escape`."""
        return _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, list[Span]]:
        """Render (role, text) turns as one string and return it with the loss spans for `trained_roles`."""
        chunks, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role).replace("\n", "\\{a}") + "\n"
            body = self.escape(text)
            if role in self.trained_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            chunks.append(f"{header}{body}{self.closing}\n")
            offset += len(chunks[-1])
        return "".join(chunks), loss_spans

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a rendered string back into (role, text) turns."""
        turns = (
            turn.removeprefix(self.opening).partition("\n")
            for turn in formatted.split(f"{self.closing}\n")[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, _, text in turns]


def format_conversations(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay each conversation's events and render its final messages, using a single shuffle.

    Returns `conv_id`, `part`, `n_turns`, `formatted` and `loss_spans` (code point offsets into `formatted`, end
    exclusive). Each part covers `turns_per_part` turn numbers, so a typical conversation fits in part 0, while a very
    long one is split across tasks. Concatenating the parts in order, nulls last, gives the full text.

    Duplicate events are applied once. Events are ordered by `seq`, nulls first, with ties broken by the other columns.
    Messages are ordered by `turn`, nulls last; ties are all kept and ordered by role and text. A null role or text is
    treated as empty, and a null id is treated as a regular id. Extra columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1.")
    edit_bounds = {
        name: F.col(name) if name in events_df.columns else F.lit(None)
        for name in ("edit_start", "edit_end")
    }
    normalized_df = events_df.select(
        "conv_id",
        F.expr(f"bigint(turn) DIV {turns_per_part} AS part"),
        "seq",
        F.col("turn").cast("bigint"),
        "message_id",
        F.coalesce("kind", F.lit("message")).alias("kind"),
        *(clean_text(name).alias(name) for name in ("role", "text")),
        *(bound.cast("bigint").alias(name) for name, bound in edit_bounds.items()),
    )

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        distinct_events = (event for event, _ in groupby(rows))
        for key, part_events in groupby(distinct_events, itemgetter("conv_id", "part")):
            if turns := _replay_events(part_events):
                yield *key, len(turns), *template.render(turns)

    columns_ddl = "part bigint, n_turns bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
    sorted_df = normalized_df.repartition("conv_id", "part").sortWithinPartitions(
        normalized_df.columns
    )
    return map_rows(
        sorted_df,
        render_partition,
        f"conv_id {normalized_df.schema['conv_id'].dataType.simpleString()}, {columns_ddl}",
    )


@dataclass
class _Message:
    role: str = ""
    pieces: list[str] = field(default_factory=list)
    withdrawn: bool = False


def _replay_events(events: Iterable[dict]) -> list[tuple[str, str]]:
    """Apply the events and return the final (role, text) of each non-deleted message, ordered by turn."""
    messages: dict[tuple, _Message] = defaultdict(_Message)
    for event in events:
        key, text = (event["turn"], event["message_id"]), event["text"]
        match event["kind"]:
            case "message" | "regenerate":
                messages[key] = _Message(messages[key].role, [text])
            case "delta":
                messages[key].pieces.append(text)
            case "edit":
                old_text = "".join(messages[key].pieces)
                start = max(0, event["edit_start"] or 0)
                end = event["edit_end"]
                messages[key].pieces = [
                    old_text[:start],
                    text,
                    "" if end is None else old_text[max(start, end) :],
                ]
            case "delete":
                messages[key].withdrawn = True
            case _:
                continue
        messages[key].role = event["role"] or messages[key].role
    sorted_messages = sorted(
        (turn is None, turn or 0, message.role, "".join(message.pieces))
        for (turn, _), message in messages.items()
        if not message.withdrawn
    )
    return [(role, text) for _, _, role, text in sorted_messages]
