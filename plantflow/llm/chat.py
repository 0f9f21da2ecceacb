"""Chat text with marked turns that can always be read back.

A turn is written as ``<s>[role]text</s>``.  A turn that would read back differently,
as its text holds ``</s>`` or its role ``]``, say, is escaped and marked as such by a
backslash before ``]``.  Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<s>[", "</s>"
#: Code points in each block that formatted text is cut into.
BLOCK = 4096
#: What is escaped, the backslash first, so that reading back in reverse order is exact.
ESCAPES = (("\\", "\\-"), ("]", "\\)"), (END, "<\\/s>"))


def _escaped(text: Column) -> Column:
    for plain, escape in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escape))
    return text


def _unescaped(text: Column) -> Column:
    for plain, escape in reversed(ESCAPES):
        text = F.replace(text, F.lit(escape), F.lit(plain))
    return text


def _turn(piece: Column) -> Column:
    """Read what stands before a turn's end mark."""
    close = F.instr(piece, "]")
    head, text = F.substring(piece, F.lit(len(START) + 1), close - (len(START) + 1)), F.substring(piece, close + 1, F.length(piece))
    escaped = F.endswith(head, F.lit("\\"))
    role = F.when(escaped, _unescaped(F.substring(head, F.lit(1), F.length(head) - 1))).otherwise(head)
    return F.struct(role.alias("role"), F.when(escaped, _unescaped(text)).otherwise(text).alias("text"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of formatted text, in order."""
    pieces = F.split(formatted, END, -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), _turn)


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One text per conversation, and which parts of it a model should learn to write.

    Returns conv_id, formatted and loss_spans, the (start, end) of each text of `learned_role`
    in code points, end exclusive.  Turns stand in the order of turn, role and text; rows that repeat stay.  A null text
    or role is empty; rows whose conv_id is null make up one conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = F.concat(F.lit(START), F.col("role"), F.lit("]"), F.col("text"), F.lit(END))
    marked = F.concat(F.lit(START), _escaped(F.col("role")), F.lit("\\]"), _escaped(F.col("text")), F.lit(END))
    same = read_turns(plain) == F.array(F.struct("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    written = (turns.withColumn("piece", F.when(same, plain).otherwise(marked))
               .withColumn("end", F.sum(F.length("piece")).over(order))
               .select("conv_id", "piece", "end", (F.col("role") == learned_role).alias("learned"))
               .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("end", "piece", "learned"))).alias("pieces")))
    spans = F.transform(F.filter("pieces", lambda x: x["learned"]), lambda x: F.struct(
        (x["end"] - F.length(x["piece"]) + F.instr(x["piece"], "]")).alias("start"), (x["end"] - len(END)).alias("end")))
    return written.select("conv_id", F.array_join(F.transform("pieces", lambda x: x["piece"]), "").alias("formatted"), spans.alias("loss_spans"))


def learned_texts(formatted: Column, spans: Column) -> Column:
    """The texts that stand at `spans` of formatted text, unescaped.

    Finding a code point means reading the text up to it, so the text is first cut into blocks, and each
    span is cut from its own blocks.
    """
    def cut(blocks: Column, span: Column) -> Column:
        first = span["start"] - 2  # the two signs before a text tell whether it is escaped
        block = F.floor(first / BLOCK)
        own = F.slice(blocks, (block + 1).cast("int"), (F.floor((span["end"] - 1) / BLOCK) - block + 1).cast("int"))
        return F.substring(F.array_join(own, ""), (first - block * BLOCK + 1).cast("int"), (span["end"] - first).cast("int"))

    def read(piece: Column) -> Column:
        text = F.substring(piece, F.lit(3), F.length(piece))
        return F.when(F.startswith(piece, F.lit("\\")), _unescaped(text)).otherwise(text)

    blocks = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    # As the only element of an array, the blocks are made once and not for every span.
    return F.transform(F.array(blocks), lambda x: F.transform(F.transform(spans, lambda span: cut(x, span)), read))[0]


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them: counts and digests of turns and of the texts at `loss_spans`."""
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            F.array_join(learned_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
