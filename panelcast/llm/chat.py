"""Turn conversations into training examples, one for each assistant reply.

Every assistant turn becomes an example of its own: all earlier turns are its
context and only that reply is trainable. Turns after the last reply form a
closing example without a trainable part, so that no turn is lost.

A turn reads ``<s>[INST]role\\ntext[/INST]</s>``, an assistant's
``<s>assistant\\ntext</s>``. Texts may hold such control strings themselves: a
backslash after their first character takes their meaning away, and reading
back removes it.

Edge cases: a null text or role reads as empty; turns are ordered by turn, role
and text, nulls first, and repeated rows are turns of their own; rows with a
null conversation id form one conversation; an empty table gives no examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.corpus import whole_text

CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"
TURN = r"(?s)<s>(?:\[INST\])?([^\n]*)\n(.*?)(?:\[/INST\])?</s>"


def escape(text: Column) -> Column:
    """Take the meaning from control strings inside a text."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_turn(role: Column, text: Column) -> Column:
    """One turn in the template. Roles are percent-encoded, which leaves plain names as they are."""
    body = F.concat(F.url_encode(role), F.lit("\n"), escape(text))
    return F.when(role == "assistant", F.concat(F.lit("<s>"), body, F.lit("</s>"))).otherwise(
        F.concat(F.lit("<s>[INST]"), body, F.lit("[/INST]</s>")))


def training_examples(conversations: DataFrame) -> DataFrame:
    """Examples of each conversation: conv_id, example, text, loss_start, loss_end.

    ``loss_start`` and ``loss_end`` bound the trainable code points of ``text``;
    both are null in an example without a reply.
    """
    turn = F.struct("turn", whole_text(F.col("role")).alias("role"), whole_text(F.col("text")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: t["role"] == "assistant").alias("reply"),
        F.transform("turns", lambda t: format_turn(t["role"], t["text"])).alias("parts"))
    examples = turns.select("conv_id", "parts", F.posexplode("reply").alias("at", "is_reply")).filter(
        F.col("is_reply") | (F.col("at") == F.size("parts") - 1))
    context = F.array_join(F.slice("parts", 1, F.col("at")), "")
    target = F.element_at("parts", F.col("at") + 1)
    start = F.char_length(context) + len("<s>assistant\n")
    end = F.char_length(context) + F.char_length(target) - len("</s>")
    return examples.select(
        "conv_id", F.col("at").alias("example"), F.concat(context, target).alias("text"),
        F.when(F.col("is_reply"), start).alias("loss_start"), F.when(F.col("is_reply"), end).alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, each as role, line feed, text."""
    roles, texts = F.regexp_extract_all(text, F.lit(TURN), 1), F.regexp_extract_all(text, F.lit(TURN), 2)
    return F.zip_with(roles, texts, lambda role, body: F.concat(F.url_decode(role), F.lit("\n"), unescape(body)))


def trainable_text(text: Column, start: Column, end: Column) -> Column:
    """What the loss covers, as it was before formatting."""
    return whole_text(unescape(F.substring(text, start + 1, end - start)))


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Read the examples back and digest each conversation's turns and trainable texts."""
    read = examples.select("conv_id", "example", "text", F.char_length("text").cast("long").alias("chars"),
                           trainable_text(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("loss"))
    # Each example repeats the one before, so only the last text is kept: all of them grow with the square of the turns.
    all_read = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("examples"),
        F.max_by("text", "example").alias("last"), F.sum("chars").alias("formatted_chars"))
    loss = F.array_join(F.col("examples.loss"), "")
    return all_read.withColumn("turns", read_turns(F.col("last"))).withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t, F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
