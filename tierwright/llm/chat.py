"""Formatting conversations for training: one example per assistant reply.

An example holds all turns up to and including the reply, and only the reply is trainable. Each
conversation is rendered once, and its examples are prefixes of that text.

Output grows with the square of a conversation's length. So a long one is never gathered: it is
rendered in segments of bounded size, and each segment is joined, tile by tile, to the examples that
hold it. All work is done by built-in functions.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwright.llm.shuffles import broadcast_if_small, materialize
from tierwright.operators.joins import repartition_for_fanout, tiled_join
from tierwright.operators.ordering import distributed_window

ASSISTANT = "assistant"
# About a million tokens, so an example that fits a model's context is one row.
SEGMENT_CHARS = 1 << 22
EXAMPLES_PER_TILE = 64
TIEBREAK_CHARS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `start`, its role, `separator`, its text and `end`.

    Where one of these or a `reserved` string stands in a role or text, a backslash is put after its
    first character, and one more if it has some already. So no text can pose as a turn, the change
    can be undone, and all other text stays as it is.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        controls = self._controls()
        if (
            any(len(control) < 2 or "\\" in control for control in controls)
            or any(a[0] in b[1:] for a in controls for b in controls)
            or any(a.startswith(b) for a, b in permutations(controls, 2))
        ):
            raise ValueError(
                "control strings need two characters, no backslash and no overlap"
            )

    def escape(self, text: Column | str) -> Column:
        """Defuse the control strings in a text."""
        return F.regexp_replace(text, self._openers(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return F.regexp_replace(text, rf"({self._openers()})\\", "$1")

    def parse(self, example: Column) -> Column:
        """The turns of a formatted text, each with its original `role` and `text`."""

        def fields(turn: Column) -> Column:
            role, text = (
                F.substring_index(turn, self.separator, side) for side in (1, -1)
            )
            role = F.substring_index(role, self.start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.split(example, re.escape(self.end))
        return F.transform(F.filter(turns, lambda turn: turn != ""), fields)

    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _openers(self) -> str:
        return "|".join(
            rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self._controls()
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    train_end: bool = True,
    keep_unanswered: bool = False,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """From rows of `conv_id`, `turn`, `role` and `text`, an example for every assistant turn.

    An example has its `conv_id`, the number of its turns as `n_turns`, whether it `is_last` in its
    conversation, its `text`, and the loss mask as a span of code points: from `loss_start`, counted
    from 0, up to `loss_end`. The span is the reply, and with `train_end` its end marker too. With
    `keep_unanswered`, a conversation that does not end in a reply gives one more example, with all
    turns and an empty span.

    An example of any length is whole. Past each multiple of `segment_chars` code points, its next
    turn opens a further row, whose text starts at `offset`. A span counts within its own row, and
    is empty in all but the last.

    Turns are ordered by `turn`, null last. Ties go by role and text, and by their hash if these
    agree in `TIE_CHARS` code points. Repeated rows are turns of their own. A null role or text is
    empty, and the rows with a null id form one conversation.
    """
    if segment_chars < 1:
        raise ValueError("a segment holds at least one character")
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    ).withColumn(
        "may_end", ((F.col("role") == ASSISTANT) | keep_unanswered).cast("int")
    )
    long_ones = _find_long_conversations(turns, template, segment_chars)
    listed = broadcast_if_small(long_ones)
    cuts = _segment_short_conversations(
        turns.join(listed, "conversation", "left_anti"), template, segment_chars
    )
    if not long_ones.isEmpty():
        long_turns = turns.join(listed, "conversation").filter(F.col("endings") > 0)
        cuts = cuts.unionByName(
            _segment_long_conversations(long_turns, template, segment_chars)
        )

    def in_segment(place: Column) -> Column:
        return F.least(place, "segment_end") - F.col("offset")

    end = F.col("end")
    reply_end = F.when(F.isnotnull("reply_length"), end - len(template.end)).otherwise(
        end
    )
    return cuts.select(
        "conversation.conv_id",
        "n_turns",
        "is_last",
        "offset",
        F.left("whole", in_segment(end).cast("int")).alias("text"),
        in_segment(reply_end - F.coalesce("reply_length", F.lit(0))).alias(
            "loss_start"
        ),
        in_segment(end if train_end else reply_end).alias("loss_end"),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts and masks.

    `n_turns` and `turns_sha256` describe the last example: each role and text, ended by a line
    feed. `loss_chars` and `loss_sha256` describe all trainable text, unescaped and in order.
    `formatted_chars` is the length of all `n_examples` together.

    SHA-256 cannot be computed in parts, so unlike the examples, this needs a conversation to fit
    into one value. Context that the examples repeat is dropped before anything is gathered.
    """

    def joined(text: str, order: str) -> Column:
        placed = F.when(F.col(text) != "", F.struct(order, text))
        return F.array_join(F.sort_array(F.collect_list(placed))[text], "")

    span = (F.col("loss_start") + 1).cast("int"), F.expr("int(loss_end - loss_start)")
    needed = examples.select(
        "conv_id",
        "offset",
        "n_turns",
        F.when(F.col("is_last"), F.col("text")).alias("transcript"),
        template.unescape(F.substring("text", *span)).alias("target"),
        F.length("text").alias("chars"),
    )
    gathered = needed.groupBy("conv_id").agg(
        template.parse(joined("transcript", "offset")).alias("turns"),
        joined("target", "n_turns").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        F.count_if(F.col("offset") == 0).alias("n_examples"),
    )
    line_end = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, line_end, turn.text, line_end)
    )
    return gathered.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _find_long_conversations(
    turns: DataFrame, template: ChatTemplate, segment_chars: int
) -> DataFrame:
    """Each `conversation` whose examples together may outgrow a segment, with its `endings`.

    Those are the turns at which an example may end.
    """
    markers = len(template.start + template.separator + template.end)
    size = F.sum(F.octet_length("text").cast("long") + F.octet_length("role") + markers)
    sizes = turns.groupBy("conversation").agg(
        (size > segment_chars / F.count("*")).alias("is_long"),
        F.sum("may_end").alias("endings"),
    )
    return materialize(sizes.filter("is_long").drop("is_long"))


def _segment_short_conversations(
    turns: DataFrame, template: ChatTemplate, segment_chars: int
) -> DataFrame:
    """Each example's mark beside the one segment of its conversation. This takes one shuffle."""
    own = Window.partitionBy("conversation").orderBy("order")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    throughout = own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = {
        name: F.sum(value).over(so_far) for name, value in _running_totals().items()
    }
    placed = _render_turns(
        repartition_for_fanout(turns, ["conversation"]), template
    ).withColumns({**totals, "endings": F.sum("may_end").over(throughout)})
    return (
        _build_segments(placed, segment_chars)
        .select("*", F.inline("marks"))
        .drop("marks")
    )


def _segment_long_conversations(
    turns: DataFrame, template: ChatTemplate, segment_chars: int
) -> DataFrame:
    """Each example's mark beside every segment up to the one in which it ends."""
    rendered = _render_turns(turns, template).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    placed = distributed_window(
        rendered, ["order", "serial"], _running_totals(), ["conversation"]
    )
    segments = materialize(_build_segments(placed, segment_chars))
    key = ["conversation", "segment"]
    marks = repartition_for_fanout(
        segments.select(*key, "endings", F.inline("marks")), [*key, "n_turns"]
    )
    wanted = marks.withColumn("segment", F.explode(F.sequence(F.lit(0), "segment")))
    return tiled_join(
        segments.drop("marks"),
        wanted.hint("shuffle_hash"),
        key,
        "endings",
        EXAMPLES_PER_TILE,
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Each turn as a `piece` of formatted text, with an `order` of bounded size."""
    start, separator, end = map(
        F.lit, (template.start, template.separator, template.end)
    )
    role = template.escape("role")
    body = template.escape("text")
    ties = [F.left(name, F.lit(TIEBREAK_CHARS)) for name in ("role", "text")]
    return turns.withColumns(
        {
            "order": F.struct(
                F.isnull("turn"), "turn", *ties, F.xxhash64("role", "text")
            ),
            "piece": F.concat(start, role, separator, body, end),
            "reply_length": F.when(F.col("role") == ASSISTANT, F.length(body)),
        }
    ).drop("turn", "role", "text")


def _running_totals() -> dict[str, Column]:
    return {
        "n_turns": F.lit(1),
        "end": F.length("piece"),
        "endings_passed": F.col("may_end"),
    }


def _build_segments(placed: DataFrame, segment_chars: int) -> DataFrame:
    """Each `segment` as a `whole` text, with the `marks` of the examples that end in it."""
    start = F.col("end") - F.length("piece")
    is_last = (F.col("may_end") == 1) & (F.col("endings_passed") == F.col("endings"))
    mark = F.struct("n_turns", "end", "reply_length", is_last.alias("is_last"))
    pieces = F.sort_array(F.collect_list(F.struct("n_turns", "piece")))["piece"]
    segment = F.call_function("div", start, F.lit(segment_chars)).alias("segment")
    return placed.groupBy("conversation", "endings", segment).agg(
        F.min(start).alias("offset"),
        F.max("end").alias("segment_end"),
        F.array_join(pieces, "").alias("whole"),
        F.collect_list(F.when(F.isnotnull("reply_length") | is_last, mark)).alias(
            "marks"
        ),
    )
