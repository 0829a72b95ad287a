"""Convert chat logs to training text by replaying events into messages and applying a template.

A log has the following columns:

- `conv_id`: the conversation id;
- `turn`, `variant`: the message that the event belongs to, in conversation order
  (`variant` distinguishes messages with the same turn);
- `seq`: the sequence number of the event within its message;
- `kind`: one of the event types defined below;
- `role`, `text`.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    get,
    greatest,
    inline,
    lit,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from shelfcast.llm.columns import let, or_empty
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.staging import stage

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
_KINDS = (MESSAGE, DELTA, EDIT, REGENERATE, DELETE)

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as `opening` role `separator` text `closing`.

    Within roles and texts, these delimiters and the `reserved` strings are escaped with a backslash
    after their first character, and backslashes are doubled. This prevents a text from injecting
    another turn, and is always reversible.
    """

    opening: str = "<s>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for token in self.controls:
            overlaps_itself = any(
                token.endswith(token[:i]) for i in range(1, len(token))
            )
            if len(token) < 2 or "\\" in token or overlaps_itself:
                raise ValueError(f"{token!r} cannot be told apart from escaped text")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control tokens that must be escaped in roles and texts."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control tokens and backslashes in `text`."""
        control_pattern = "|".join(map(re.escape, self.controls))
        first_chars = re.escape("".join(sorted({token[0] for token in self.controls})))
        return regexp_replace(
            text, rf"(?s)(?=[\\{first_chars}])(?=\\|{control_pattern}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of `escape`."""
        return regexp_replace(text, r"\\(\\?)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) structs, one per turn."""

        def parse_turn(segment: Column) -> Column:
            body = substr(segment, lit(len(self.opening) + 1))
            return let(split(body, re.escape(self.separator), 2), to_turn_struct)

        def to_turn_struct(fields: Column) -> Column:
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by `loss_spans`, unescaped and concatenated."""

        def extract_span(span: Column) -> Column:
            length = span["end"] - span["start"]
            return self.unescape(substr(formatted, span["start"] + 1, length))

        return concat_ws("", transform(loss_spans, extract_span))


def partition_log(log: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Repartition a log by (conv_id, part) in a single shuffle that all later steps reuse.

    Each `part` covers `turns_per_part` turn numbers, so very long conversations are spread across
    tasks. An existing `part` column is overwritten.
    """
    part = floor(greatest("turn", lit(0)) / turns_per_part)
    return log.withColumn("part", part).repartition("conv_id", "part")


def turns_to_log(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to a partitioned log with one message event per row.

    Rows with the same turn, including duplicates, are all kept and ordered by role and text.
    """
    turn_keys = "conv_id", "part", "turn"
    turn_window = Window.partitionBy(*turn_keys).orderBy(
        or_empty("role"), or_empty("text")
    )
    return partition_log(turns, turns_per_part).select(
        *turn_keys,
        row_number().over(turn_window).alias("variant"),
        lit(0).alias("seq"),
        lit(MESSAGE).alias("kind"),
        "role",
        "text",
    )


def replay_messages(log: DataFrame) -> DataFrame:
    """Replay the output of `partition_log` into messages: (conv_id, part, turn, variant, role, text).

    A delta appends to its message. A message, edit or regenerate event overwrites the text, and a
    delete removes the message until one of those three follows. The latest non-null role is used.

    Events are deduplicated, and those of null or unknown kind are dropped. Ties on `seq` are broken
    by putting deltas last, then by kind, role and text. A null text or role is treated as empty.
    A null `turn`, `variant` or `seq` sorts first, and a null `conv_id` is a regular grouping key.
    Other columns are ignored. An empty log yields no messages.
    """
    kind = col("kind")
    message_keys = ("conv_id", "part", "turn", "variant")
    event = struct(
        "seq",
        (kind == DELTA).alias("appends"),
        "kind",
        "role",
        or_empty("text").alias("text"),
    )
    events = sort_array(collect_set(event)).alias("events")
    histories = log.filter(kind.isin(*_KINDS)).groupBy(*message_keys).agg(events)
    return histories.select(*message_keys, inline(_fold_events(col("events"))))


def render(messages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format the output of `replay_messages` as (conv_id, part, n_turns, formatted, loss_spans).

    Concatenating a conversation's parts in order gives its full text. `loss_spans` holds the
    [start, end) offsets, in code points, of the trained roles' texts within `formatted`.
    """
    header = concat(
        lit(template.opening), template.escape(col("role")), lit(template.separator)
    )
    turns = messages.withColumns({"head": header, "body": template.escape(col("text"))})
    segment = concat("head", "body", lit(template.closing))
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "variant")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = (
        F.sum(F.length(segment)).over(running_window) - len(template.closing)
    ).cast("int")
    span = struct((col("end") - F.length("body")).alias("start"), "end")
    segments = sort_array(collect_list(struct("end", segment.alias("piece"))))
    loss_span = when(col("role").isin(*template.trained_roles), span)
    return (
        turns.withColumn("end", end_offset)
        .groupBy("conv_id", "part")
        .agg(
            count("*").alias("n_turns"),
            concat_ws("", segments["piece"]).alias("formatted"),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
        )
    )


def compute_round_trip_digests(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `render` and compute per-conversation digests to check against the source.

    `turns_sha256` hashes each turn's role and text, both followed by a newline, and `loss_sha256`
    hashes the text in the loss spans. Single-part conversations are hashed before the shuffle.
    SHA-256 digests cannot be merged, so each multi-part conversation is collected into one row.
    """
    formatted = col("formatted")
    parts = rendered.select(
        "conv_id",
        "part",
        template.parse(formatted).alias("turns"),
        template.trained_text(formatted, col("loss_spans")).alias("trained"),
        F.length(formatted).alias("chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    multipart_ids = (
        rendered.filter("part > 0")
        .select("conv_id", lit(True).alias("divided"))
        .distinct()
    )
    parts = lookup_join(
        parts, stage(multipart_ids, "divided_conversations"), ["conv_id"]
    )
    is_single_part = col("divided").isNull() & col("conv_id").isNotNull()

    def compute_digest(text: Column) -> Column:
        segments = collect_list(
            when(~is_single_part, struct("part", text.alias("text")))
        )
        full_text = concat_ws("", sort_array(segments)["text"])
        return coalesce(
            F.max(when(is_single_part, sha2(text, 256))), sha2(full_text, 256)
        )

    return parts.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        compute_digest(concat_ws("", lines)).alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        compute_digest(col("trained")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def _fold_events(events: Column) -> Column:
    """Reduce sorted events to a one-element array of (role, text), or null for a deleted message."""
    reset_indices = transform(
        events, lambda event, i: when(~event["appends"], i).otherwise(0)
    )

    def replay_from(start: Column) -> Column:
        role = try_element_at(array_compact(events["role"]), lit(-1))
        text = concat_ws("", F.slice(events["text"], start + 1, size(events)))
        message = struct(coalesce(role, lit("")).alias("role"), text.alias("text"))
        return when(get(events, start)["kind"] != DELETE, array(message))

    return let(array_max(reset_indices), replay_from)
