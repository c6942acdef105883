"""Render conversations as training text, with round-trip validation.

The grammar is ``(start role "\\n" text end "\\n")*``. Each conversation is first rendered verbatim and parsed.
Turns that fail to round-trip are re-rendered with stricter escaping until the full text round-trips. This
prevents turn injection while leaving ordinary text unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    floor,
    make_valid_utf8,
    struct,
    to_json,
    when,
)

from nestegg.llm.columns import SPANS_TYPE, text_or_empty
from nestegg.llm.tasks import chunks, map_groups, with_row_results
from nestegg.operators.frames import alias_columns, all_not_null
from nestegg.operators.joins import lookup_join
from nestegg.session import materialize

TURNS_PER_ROW = 1_024

_AUDIT_METRICS_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


class ChatSyntaxError(ValueError):
    """Raised when text is not a sequence of well-formed turns."""


class ParsedTurn(NamedTuple):
    """A turn's unescaped role and text, with the text's code point offsets in the rendered string."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings around a turn.

    One is escaped by a backslash after its first character, and what already looks escaped gets one more.
    In a role, a line break is also written as ``\\n`` and a backslash as two.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def __post_init__(self):
        first_chars = {*self.start[:1], *self.end[:1]}
        remaining_chars = {*self.start[1:], *self.end[1:]}
        is_prefix = self.start.startswith(self.end) or self.end.startswith(self.start)
        if (
            is_prefix
            or min(len(self.start), len(self.end)) < 2
            or first_chars & remaining_chars
            or (first_chars | remaining_chars) & {"\\", "\n"}
        ):
            raise ValueError(
                "control strings must not overlap, be one character, or hold a backslash or line break"
            )

    def render(
        self, turns: Sequence[tuple[str, str]]
    ) -> tuple[str, list[ParsedTurn], int]:
        """Render (role, text) turns and return the text, the parsed turns and the number of escaped turns."""
        rendered_turns = unescaped_turns = [self._turn(*turn) for turn in turns]
        escape_strategies = [
            self._turn_with_escaped_text,
            self._turn_escaped_throughout,
        ]
        while (parsed := self._read_back("".join(rendered_turns), turns)) is None:
            escape_turn = escape_strategies.pop(0)
            rendered_turns = [
                text if self._read_back(text, [turn]) else escape_turn(*turn)
                for text, turn in zip(rendered_turns, turns)
            ]
        return (
            "".join(rendered_turns),
            parsed,
            sum(
                text != original
                for text, original in zip(rendered_turns, unescaped_turns)
            ),
        )

    def parse(self, rendered: str) -> list[ParsedTurn]:
        """Parse rendered text into turns in a single left-to-right pass."""
        turns, position = [], 0
        while position < len(rendered):
            role_start = position + len(self.start)
            end_match = self._control.search(rendered, role_start)
            role_end = (
                rendered.find("\n", role_start, end_match.start()) if end_match else -1
            )
            is_closed = role_end >= 0 and rendered.startswith(
                f"{self.end}\n", end_match.start()
            )
            if not (rendered.startswith(self.start, position) and is_closed):
                raise ChatSyntaxError(f"no well-formed turn at character {position}")
            role = self.unescape(rendered[role_start:role_end])
            role = re.sub(r"\\([\\n])", lambda match: match[1].replace("n", "\n"), role)
            start, end = role_end + 1, end_match.start()
            turns.append(
                ParsedTurn(role, self.unescape(rendered[start:end]), start, end)
            )
            position = end_match.end() + 1
        return turns

    def escape(self, text: str) -> str:
        return self._escapable.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        return self._escapable.sub(lambda match: match[0].replace("\\", "", 1), text)

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(f"{re.escape(self.start)}|{re.escape(self.end)}")

    @cached_property
    def _escapable(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(delimiter[0])}\\*{re.escape(delimiter[1:])}"
                for delimiter in (self.start, self.end)
            )
        )

    def _turn(self, role: str, text: str) -> str:
        return f"{self.start}{role}\n{text}{self.end}\n"

    def _turn_with_escaped_text(self, role: str, text: str) -> str:
        return self._turn(role, self.escape(text))

    def _turn_escaped_throughout(self, role: str, text: str) -> str:
        return self._turn(
            self.escape(role.replace("\\", r"\\").replace("\n", r"\n")),
            self.escape(text),
        )

    def _read_back(
        self, rendered: str, turns: Sequence[tuple[str, str]]
    ) -> list[ParsedTurn] | None:
        """Return the parsed turns if ``rendered`` round-trips to ``turns``, otherwise None."""
        try:
            parsed = self.parse(rendered)
        except ChatSyntaxError:
            return None
        return (
            parsed
            if [(turn.role, turn.text) for turn in parsed] == list(turns)
            else None
        )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render (conv_id, turn, role, text) as (conv_id, section, part, is_whole, formatted, loss_spans, n_escaped).

    ``loss_spans`` holds the code point ranges in ``formatted`` of the text from ``loss_roles``. Turns are ordered
    by ``turn`` (nulls last), then by role and text; duplicate rows are separate turns. Null roles and texts are
    treated as empty, text is never truncated, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored.

    A conversation normally produces one row with ``is_whole`` set. To bound task size, each range of
    ``turns_per_row`` turn numbers is rendered as a separate ``section`` (null for null turns), split into parts
    of at most that many turns. Concatenating the rows by section and part gives the full text.
    """

    def render_section(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        conv_id, section, is_whole = key
        for part, turns in enumerate(
            chunks(((role, text) for _, role, text in rows), turns_per_row)
        ):
            formatted, parsed, n_escaped = template.render(turns)
            loss_spans = [
                (turn.start, turn.end) for turn in parsed if turn.role in loss_roles
            ]
            yield conv_id, section, part, is_whole, formatted, loss_spans, n_escaped

    content_columns = {
        name: make_valid_utf8(text_or_empty(name)) for name in ("role", "text")
    }
    turns = conversations.select(
        "conv_id",
        "turn",
        *alias_columns(**content_columns, section=floor(col("turn") / turns_per_row)),
    )
    schema = f"section bigint, part int, is_whole boolean, formatted string, loss_spans {SPANS_TYPE}, n_escaped int"
    group_keys = ["conv_id", "section", "is_whole"]
    order_by = ["turn", "role", "text"]
    return map_groups(
        _with_is_whole(turns, turns_per_row),
        group_keys,
        render_section,
        _schema_with_conv_id(turns, schema),
        order_by,
    )


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and return one row of counts and digests per conversation.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Single-row conversations need no shuffle.
    Digests depend on input order, so each multi-row conversation is streamed through a single task.
    """

    def audit_single_row(row: dict | None) -> tuple | None:
        return row and _compute_audit_metrics([row], template)

    def audit_parts(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        yield *key, *_compute_audit_metrics((row for _, _, row in rows), template)

    content = struct("formatted", "loss_spans")
    is_whole = col("is_whole")
    content_columns = alias_columns(
        whole=when(is_whole, content), unread=when(~is_whole, content)
    )
    audited = with_row_results(
        formatted.select("conv_id", "section", "part", *content_columns),
        audit_single_row,
        col("whole"),
        _AUDIT_METRICS_SCHEMA,
    )
    materialized = materialize(audited.drop("whole"), "audits")
    parts = materialized.filter(all_not_null("unread")).select(
        "conv_id", "section", "part", "unread"
    )
    order_by = [asc_nulls_last("section"), "part"]
    multipart_metrics = map_groups(
        parts,
        ["conv_id"],
        audit_parts,
        _schema_with_conv_id(parts, _AUDIT_METRICS_SCHEMA),
        order_by,
    )
    return multipart_metrics.union(
        materialized.filter(~all_not_null("unread")).select(*multipart_metrics.columns)
    )


def _with_is_whole(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Add ``is_whole``, flagging conversations that fit in one row. The check does not read the text column."""
    fits_one_row = (count("*") <= turns_per_row) & (
        count_distinct(struct("section")) == 1
    )
    # Encode the id as JSON to get a null-safe join key.
    keyed = turns.withColumn("key", to_json(struct("conv_id")))
    split_chats = materialize(
        keyed.groupBy("key")
        .agg(fits_one_row.alias("is_whole"))
        .filter(~col("is_whole")),
        "split-chats",
    )
    return lookup_join(keyed, split_chats, "key").drop("key").fillna({"is_whole": True})


def _compute_audit_metrics(
    rows: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_digest, loss_digest = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for row in rows:
        text = row["formatted"]
        turns = template.parse(text)
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]])
            for span in row["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )


def _schema_with_conv_id(df: DataFrame, schema: str) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {schema}"
