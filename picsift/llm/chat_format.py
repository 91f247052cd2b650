"""Format conversations with typed content parts as training text with a loss mask.

A turn's parts are visited in order: text is taken over with its control
strings escaped, and each image, audio clip or document becomes a placeholder
whose reference and expanded token count are recorded. Each turn reads
``<|im_start|>role<|im_sep|>content<|im_end|>``; only the contents of the
assistant's turns are trained on.

Conversations are put together by one window and one grouping over the same
partitioning, all in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

#: Tokens that an attachment takes in the model's input, by its kind and size.
IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1024

PARTS = (
    "array<struct<kind: string, text: string, reference: string,"
    " width: int, height: int, seconds: double, pages: int>>"
)

#: What follows the first character of a control string: of this template, and of others
#: that a tokenizer may know (</s>, [INST], <<SYS>> and their counterparts).
_CONTROL_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


#: Takes the place of what isn't text while texts are joined.
_MARK = "\u0001"


def escaped(text: Column) -> Column:
    """``text`` with a backslash inside each control string, one more where there are some already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_REST, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_REST, r"$1$2")


def _with_attachment_fields(parts: Column) -> Column:
    return F.from_json(F.to_json(parts), PARTS)


def _placeholder(part: Column) -> Column:
    return F.concat(F.lit("<|"), F.regexp_replace(part["kind"], r"[^A-Za-z0-9_]", "_"), F.lit("|>"))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _content(parts: Column) -> Column:
    """The parts in order: text escaped, all others as placeholders.

    Neighbouring texts are joined first, so that no control string arises where
    they meet. ``_MARK`` and a digit stand for other parts until then.
    """
    text = lambda part: F.replace(F.coalesce(part["text"], F.lit("")), F.lit(_MARK), F.lit(_MARK + "0"))
    joined = F.array_join(F.transform(parts, lambda p: F.when(_is_text(p), text(p)).otherwise(_MARK + "1")), "")
    placeholders = F.transform(F.filter(parts, lambda p: ~_is_text(p)), _placeholder)
    texts = F.transform(F.split(escaped(joined), _MARK + "1"), lambda t: F.replace(t, F.lit(_MARK + "0"), F.lit(_MARK)))
    return F.array_join(F.transform(texts, lambda t, i: F.concat(t, F.coalesce(F.get(placeholders, i), F.lit("")))), "")


def _n_tokens(part: Column) -> Column:
    patches = F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    tokens = (
        F.when(part["kind"] == "image", patches)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .when(part["kind"] == "document", part["pages"] * DOCUMENT_TOKENS_PER_PAGE)
    )
    return F.coalesce(tokens, F.lit(0)).cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, and ``parts`` or ``text``).

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (array of start and
    end, in code points, end exclusive), ``attachments`` (array of turn
    index, kind, reference and n_tokens, in reading order) and
    ``attachment_tokens``, their sum.

    Turns are ordered by ``turn``, null first, then by role and content, so
    that ties and repeated rows have one order; all rows stay. A null role or
    text is empty, a null part kind means text, and a kind without a size rule
    takes no tokens. Each row without conv_id is a conversation of its own. Other
    columns are ignored.
    """
    has_attachments = "parts" in turns.columns
    parts, content = F.lit(None), escaped(F.coalesce("text", F.lit(""))) if "text" in turns.columns else None
    if has_attachments:
        parts, content = F.coalesce(_with_attachment_fields(F.col("parts")), F.array().cast(PARTS)), _content(F.col("parts"))
    apart = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    rows = turns.select(
        "conv_id", apart.alias("apart"), "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"),
        *([] if has_attachments else ["text"]),
    )
    rows = rows.withColumn("content", content)
    rows = rows.withColumn("head", F.concat(F.lit(START), escaped(F.col("role")), F.lit(SEPARATOR)))
    rows = rows.withColumn("length", F.length("head") + F.length("content") + len(END))

    in_order = Window.partitionBy("conv_id", "apart").orderBy("turn", "role", "content")
    rows = rows.withColumns(
        {
            "place": F.row_number().over(in_order) - 1,
            "end": F.sum("length").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - len(END),
        }
    )
    attachments = F.array().cast("array<struct<kind: string, reference: string, n_tokens: long>>")
    if has_attachments:
        attachments = F.transform(
            F.filter("parts", lambda p: ~_is_text(p)),
            lambda p: F.struct(p["kind"].alias("kind"), p["reference"].alias("reference"), _n_tokens(p).alias("n_tokens")),
        )
    turn = F.struct(
        "place",
        F.concat("head", "content", F.lit(END)).alias("formatted"),
        (F.col("role") == TRAINED_ROLE).alias("trained"),
        (F.col("end") - F.length("content")).alias("start"),
        "end",
        attachments.alias("attachments"),
    )
    grouped = rows.groupBy("conv_id", "apart").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    placed = F.flatten(
        F.transform(
            "turns",
            lambda t: F.transform(
                t["attachments"],
                lambda a: F.struct(t["place"].alias("turn"), a["kind"].alias("kind"), a["reference"].alias("reference"), a["n_tokens"].alias("n_tokens")),
            ),
        )
    )
    spans = F.transform(
        F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))
    )
    return grouped.select(
        "conv_id",
        F.array_join("turns.formatted", "").alias("formatted"),
        spans.alias("loss_spans"),
        placed.alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["n_tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text, placeholders included."""
    turns = F.split(formatted, r"\Q" + START + r"\E")
    return F.transform(
        F.slice(turns, 2, F.greatest(F.size(turns) - 1, F.lit(0))),
        lambda turn: F.struct(
            unescaped(F.substring_index(turn, SEPARATOR, 1)).alias("role"),
            unescaped(F.substring_index(F.substring_index(turn, SEPARATOR, -1), END, 1)).alias("text"),
        ),
    )


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), ""
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: counts and digests of its turns and trained text."""
    read = format_conversations(turns).withColumns(
        {
            "turns": read_turns(F.col("formatted")),
            "loss_text": trained_text(F.col("formatted"), F.col("loss_spans")),
        }
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )
