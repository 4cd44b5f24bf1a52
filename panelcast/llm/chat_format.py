"""Chat formatting with Spark expressions only.

A conversation's turns are collected as structs and sorted; adjacent turns of one role merge into
one block; blocks are concatenated under a template.  Control strings inside texts are escaped, so
the output can be read back turn by turn, and a loss mask marks what a model should learn to say.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks a block as open + role + says + texts joined by also + close."""

    open: str = "<|start|>"
    says: str = "<|says|>"
    also: str = "<|also|>"
    close: str = "<|end|>\n"


TEMPLATE = ChatTemplate()

# A control string is its first character and a rest that this recognises: the template's own
# marks, and those of other common templates, which a tokenizer may take for special tokens.
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape_controls(text: Column) -> Column:
    """Puts one more backslash after the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescape_controls(text: Column) -> Column:
    """Undoes ``escape_controls``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def _segments(turns: Column, template: ChatTemplate, learned_role: str) -> Column:
    """Alternating marks and texts of sorted turns, each with whether the loss covers it."""

    def piece(text: Column | str, learned: Column | bool) -> Column:
        return F.struct(
            (F.lit(text) if isinstance(text, str) else text).alias("text"),
            (F.lit(learned) if isinstance(learned, bool) else learned).alias("learned"),
        )

    def of_turn(turn: Column, i: Column) -> Column:
        same = (i > 0) & (F.get(turns, i - 1)["role"] == turn["role"])
        closed = F.when(i > 0, template.close).otherwise("")
        opened = F.concat(closed, F.lit(template.open), escape_controls(turn["role"]), F.lit(template.says))
        mark = F.when(same, template.also).otherwise(opened)
        return F.array(piece(mark, False), piece(escape_controls(turn["text"]), turn["role"] == learned_role))

    return F.concat(F.flatten(F.transform(turns, of_turn)), F.array(piece(template.close, False)))


def format_chats(
    turns: DataFrame, key: str = "conv_id", template: ChatTemplate = TEMPLATE, learned_role: str = "assistant"
) -> DataFrame:
    """One row per conversation: key, ``formatted`` and ``mask``.

    ``turns`` has ``key``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are
    ordered by number, then role, then text, nulls first; repeated rows stay.  A null role or text
    counts as empty.  ``mask`` lists runs of characters of ``formatted`` in order, each with
    whether the loss covers it.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    gathered = turns.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns")
    )
    laid_out = gathered.select(key, _segments(F.col("turns"), template, learned_role).alias("segments"))
    return laid_out.select(
        key,
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.transform(
            "segments", lambda s: F.struct(F.length(s["text"]).alias("chars"), s["learned"].alias("learned"))
        ).alias("mask"),
    )


def read_turns(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Reads a formatted conversation back as an array of (role, text), one per original turn."""
    quoted = lambda mark: rf"\Q{mark}\E"

    def of_block(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(len(template.open) + 1)), template.says, 1)
        said = F.substr(block, F.length(role) + len(template.open + template.says) + 1)
        return F.transform(
            F.split(said, quoted(template.also), -1),
            lambda t: F.struct(unescape_controls(role).alias("role"), unescape_controls(t).alias("text")),
        )

    blocks = F.split(formatted, quoted(template.close), -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), of_block))


def learned_text(formatted: Column, mask: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Reads all text under the loss mask, unescaped, with nothing between its runs.

    The conversation is split at its marks once, so the time grows with its length only.  Runs of the
    mask are marks and texts in turn.
    """
    opened = rf"\Q{template.open}\E.*?\Q{template.says}\E"
    marks = rf"(?s)(?:\Q{template.close}\E)?{opened}|\Q{template.also}\E|\Q{template.close}\E"
    texts = F.split(formatted, marks, -1)

    def under_mask(text: Column, i: Column) -> Column:
        run = F.get(mask, 2 * i + 1)
        return F.when(run["learned"], unescape_controls(F.substr(text, F.lit(1), run["chars"]))).otherwise("")

    return F.array_join(F.transform(F.slice(texts, F.lit(2), F.size(texts) - 2), under_mask), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation and digests what can be read back from the output."""
    said = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = format_chats(turns).select(
        "conv_id", "formatted", said.alias("said"), learned_text(F.col("formatted"), F.col("mask")).alias("learned")
    )
    return read.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
