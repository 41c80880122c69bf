"""Conversations with typed content parts, formatted as training text.

A message is a list of parts: text, images, audio, documents. Each kind of part has a
visitor that turns it into text: text is escaped, anything else becomes a placeholder and
is recorded as an attachment with the number of tokens that it will take up. Turns are
wrapped in markers. Marker-like strings inside texts are escaped reversibly, so the
conversation can be read back from its formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|start|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
#: What opens a control string: ``<|``, ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``. A backslash after the bracket disarms it.
_CONTROL = r"(\||/?s>|/?INST\])"

#: Tokens for each unit of a part: an image patch, a second of audio, a page of a document.
UNIT_TOKENS = {"image": 1, "audio": 25, "document": 512}
PART = "struct<kind: string, text: string, ref: string, units: int>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def _visit_text(part: Column) -> Column:
    return F.coalesce(part["text"], F.lit(""))


def _visit_attachment(part: Column) -> Column:
    return F.concat(F.lit("<|"), part["kind"], F.lit("|>"))


#: How a part of each kind is flattened; other kinds are refused.
VISITORS = {"text": _visit_text, **dict.fromkeys(UNIT_TOKENS, _visit_attachment)}


def _visit(part: Column) -> Column:
    flat = F.raise_error(F.concat(F.lit("unknown kind of content part: "), F.coalesce(part["kind"], F.lit("null")))).cast("string")
    for kind, visit in VISITORS.items():
        flat = F.when(part["kind"] == kind, visit(part)).otherwise(flat)
    return flat


def _flatten(parts: Column) -> Column:
    """The parts as one text. Texts that follow each other are escaped as one, so no marker can form between them."""
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))

    def add(so_far: Column, part: Column) -> Column:
        attached = F.struct(F.concat(so_far["done"], escape(so_far["text"]), _visit(part)).alias("done"), F.lit("").alias("text"))
        return F.when(part["kind"] == "text", F.struct(so_far["done"].alias("done"), F.concat(so_far["text"], _visit(part)).alias("text"))).otherwise(attached)

    return F.reduce(parts, start, add, lambda all_parts: F.concat(all_parts["done"], escape(all_parts["text"])))


def _tokens(part: Column) -> Column:
    each = F.lit(0)
    for kind, tokens in UNIT_TOKENS.items():
        each = F.when(part["kind"] == kind, F.lit(tokens)).otherwise(each)
    return (each * F.coalesce(part["units"], F.lit(1))).cast("long")


def text_parts(text: Column) -> Column:
    """A message that is one text, as a list of parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units"))).cast(f"array<{PART}>")


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation, from ``conv_id, turn, role, parts`` (an array of ``PART``).

    Returns ``conv_id``; ``segments``, whose texts make up the formatted conversation and whose
    ``learned`` flags are the loss mask (true for what the assistant says); ``attachments`` in
    order, with turn, kind, reference and tokens; and ``attachment_tokens``.

    Turns are ordered by number, ties by role and then content; repeated rows stay. Null parts
    and null texts are empty, a null role is an empty one, and rows with a null conv_id form one
    conversation. The result of a conversation is one value, so one conversation has to fit into
    a row. An empty table gives an empty result; other columns are ignored.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    others = F.filter(parts, lambda p: p["kind"] != "text")
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        _flatten(parts).alias("content"),
        F.transform(others, lambda p: F.struct(F.col("turn").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens"))).alias("attachments"),
    )
    talks = messages.select("conv_id", turn.alias("said")).groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def wrap(t: Column) -> Column:
        head = F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"))
        return F.array(segment(head, F.lit(False)), segment(t["content"], t["role"] == LEARNED_ROLE), segment(F.lit(END), F.lit(False)))

    attachments = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    total = F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
    done = talks.select("conv_id", F.flatten(F.transform("turns", wrap)).alias("segments"), attachments.alias("attachments"))
    return done.withColumn("attachment_tokens", total)


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """``role, text`` of every turn, read back from a formatted conversation."""
    marked = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda t: t != "")

    def turn(t: Column) -> Column:
        role = F.substring_index(t, "\n", 1)
        return F.struct(F.url_decode(F.substr(role, F.lit(len(START) + 1))).alias("role"), unescape(F.substr(t, F.char_length(role) + 2)).alias("text"))

    return F.transform(marked, turn)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` and describe what can be read back from the result."""
    talks = format_conversations(messages.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    read = talks.select("conv_id", formatted_text(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("learned"))
    read = read.withColumn("turns", read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
