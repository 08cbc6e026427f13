"""Chat formatting: conversations as one training text each, with a loss mask.

Template: `<role>` opens a block, `</turn>` ends each turn; turns of one role in a row
share a block, as in `<user>Hi</turn>Anyone there?</turn><assistant>Yes.</turn>`.
Inside texts and roles a backslash is written `\\\\` and `<` is written `\\l` (in roles also
`>` as `\\g` and `/` as `\\s`), so a text can never open a block or end a turn, and reading
the template back gives every turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_OF_TURN = "</turn>"


def escape(text: Column) -> Column:
    """The text without any `<`; undone by `unescape`."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<"), F.lit("\\l"))


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit(">"), F.lit("\\g")), F.lit("/"), F.lit("\\s"))


def unescape(text: Column) -> Column:
    """The text or role as it was before escaping."""
    def restore(part: Column) -> Column:
        for written, meant in (("\\l", "<"), ("\\g", ">"), ("\\s", "/")):
            part = F.replace(part, F.lit(written), F.lit(meant))
        return part

    plain = ~F.contains(text, F.lit("\\"))
    return F.when(plain, text).otherwise(F.array_join(F.transform(F.split(text, r"\\\\"), restore), "\\"))


def _merged(turns: Column) -> Column:
    """Sorted turns as blocks (role, texts); neighbours of one role share a block."""
    def add(blocks: Column, turn: Column) -> Column:
        last = F.element_at(blocks, -1)
        longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        same = (F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"])
        return F.when(same, F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(longer))) \
            .otherwise(F.concat(blocks, F.array(new)))

    return F.aggregate(turns, F.array().cast("array<struct<role:string,texts:array<string>>>"), add)


def _spans(blocks: Column, trained_role: str) -> Column:
    """(start, length) in characters of every text of the trained role; start counts from 1."""
    def over_texts(state: Column, text: Column) -> Column:
        span = F.struct(state["at"].alias("start"), F.length(text).cast("long").alias("length"))
        return F.struct((state["at"] + F.length(text) + len(END_OF_TURN)).alias("at"),
                        F.when(state["trained"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"), state["trained"].alias("trained"))

    def over_blocks(state: Column, block: Column) -> Column:
        opened = F.struct((state["at"] + F.length(block["role"]) + 2).alias("at"), state["spans"].alias("spans"),
                          (block["role"] == F.lit(trained_role)).alias("trained"))
        return F.aggregate(block["texts"], opened, over_texts)

    start = F.struct(F.lit(1).cast("long").alias("at"),
                     F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"),
                     F.lit(False).alias("trained"))
    return F.aggregate(blocks, start, over_blocks, lambda state: state["spans"])


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    `turns` has conv_id, turn, role and text. Turns follow their number; those without one
    come last, and ties are ordered by role and text. Repeated rows are turns of their own,
    a null text or role is empty, and other columns are ignored. `loss_spans` marks the
    characters of `formatted` to train on: the texts of `trained_role`, as escaped.
    A conversation is one row of the result, so its turns meet in one task.
    """
    said = turns.select("conv_id", F.struct(
        F.col("turn").isNull().alias("unnumbered"), F.col("turn"),
        _escape_role(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")).alias("said"))
    blocks = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns")) \
        .select("conv_id", _merged(F.col("turns")).alias("blocks"))
    written = F.transform("blocks", lambda b: F.concat(
        F.lit("<"), b["role"], F.lit(">"), F.array_join(b["texts"], END_OF_TURN), F.lit(END_OF_TURN)))
    return blocks.select("conv_id", F.array_join(written, "").alias("formatted"),
                         _spans(F.col("blocks"), trained_role).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    # A block ends where an end of turn is followed by the head of the next one, or by nothing.
    blocks = F.split(formatted, END_OF_TURN + "(?=<[^/]|$)")

    def turns_of(block: Column) -> Column:
        role = unescape(F.regexp_extract(block, "^<([^>]*)>", 1))
        texts = F.split(F.regexp_replace(block, "^<[^>]*>", ""), END_OF_TURN)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns_of))


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what reads back: turns and trained text, as digests."""
    chats = format_chats(conversations)
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
