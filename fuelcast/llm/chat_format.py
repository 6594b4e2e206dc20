"""Formatting conversations of many layouts for chat training.

Datasets keep dialogues in different shapes: one row per turn, a list of
messages, or prompt and instruction columns. A table's nested field paths are
hashed into a fingerprint, and the fingerprint selects a declarative mapping
from that layout to canonical turns. The template then marks each turn,
escapes control strings inside texts so that they can be restored, and keeps a
loss mask over the assistant's words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN_OPEN, ROLE_END, TURN_CLOSE = "<|turn|>", "<|says|>", "<|end|>"
#: Beginnings of control strings in this and other common chat templates.
CONTROLS = ("<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")
#: How the escape character and the first character of a control string are written inside texts.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("[", "\\s"))
ASSISTANT = "assistant"


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """The paths of all leaf fields; ``[]`` marks the elements of an array."""
    if isinstance(kind, StructType):
        return [leaf for field in kind for leaf in field_paths(field.dataType, f"{path}.{field.name}".lstrip("."))]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, path + "[]")
    return [path]


def fingerprint(paths: Sequence[str]) -> str:
    """A hash of field paths that does not depend on their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _turn(role: Column | str, text: Column | str, place: Column | str | int) -> Column:
    as_column = {True: F.lit, False: lambda x: x}
    return F.struct(as_column[isinstance(place, int)](place).cast("bigint").alias("turn"),
                    F.coalesce(as_column[isinstance(role, str)](role), F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))


def _from_rows(rows: DataFrame) -> DataFrame:
    turn = _turn(F.col("role"), F.col("text"), F.col("turn"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def _from_messages(rows: DataFrame) -> DataFrame:
    turns = F.transform(F.coalesce("messages", F.array()), lambda m, i: _turn(m["role"], m["content"], i))
    return rows.select("conv_id", turns.alias("turns"))


def _from_prompt(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", F.array(
        _turn("user", F.col("prompt"), 0), _turn(ASSISTANT, F.col("response"), 1)).alias("turns"))


def _from_instruction(rows: DataFrame) -> DataFrame:
    task = F.concat_ws("\n\n", "instruction", F.when(F.col("input") != "", F.col("input")))
    return rows.select("conv_id", F.array(_turn("user", task, 0), _turn(ASSISTANT, F.col("output"), 1)).alias("turns"))


#: The known layouts: the field paths that identify each, and its mapping to canonical turns.
LAYOUTS = {
    ("conv_id", "turn", "role", "text"): _from_rows,
    ("conv_id", "messages[].role", "messages[].content"): _from_messages,
    ("conv_id", "prompt", "response"): _from_prompt,
    ("conv_id", "instruction", "input", "output"): _from_instruction,
}
MAPPINGS = {fingerprint(paths): (paths, mapping) for paths, mapping in LAYOUTS.items()}


def canonical_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` (``turn``, ``role``, ``text``), whatever the layout of ``rows``.

    An exact match of the table's fingerprint wins. Otherwise extra columns
    are ignored: the known layout with the most fields that the table has in
    full is used. Turns sort by number (null first), role and text, so
    repeated turns stay and keep a fixed order; null roles and texts are
    empty. A table of no known layout raises ``ValueError``.
    """
    paths = field_paths(rows.schema)
    known = MAPPINGS.get(fingerprint(paths))
    if known is None:
        fitting = [layout for layout in LAYOUTS if set(layout) <= set(paths)]
        if not fitting:
            raise ValueError(f"no known conversation layout has only fields of {sorted(paths)}")
        known = MAPPINGS[fingerprint(max(fitting, key=len))]
    columns = dict.fromkeys(path.split("[")[0].split(".")[0] for path in known[0])
    return known[1](rows.select(*columns))


def escaped(text: Column) -> Column:
    """Text in which no control string is left, and every backslash begins an escape."""
    written = dict(ESCAPES)
    text = F.replace(text, F.lit("\\"), F.lit(written["\\"]))
    for control in CONTROLS:
        text = F.replace(text, F.lit(control), F.lit(written[control[0]] + control[1:]))
    return text


def unescaped(text: Column) -> Column:
    """The text as it was before ``escaped``. Backslashes come last, so they never form a new escape."""
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def formatted(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the ``formatted`` text and its ``loss_mask``.

    The mask lists ``start`` (inclusive) and ``end`` (exclusive), in code
    points, of each assistant text. A conversation without turns is empty.
    """
    def marked(turn: Column) -> Column:
        return F.concat(F.lit(TURN_OPEN), escaped(turn["role"]), F.lit(ROLE_END), escaped(turn["text"]), F.lit(TURN_CLOSE))

    parts = conversations.withColumn("parts", F.transform("turns", marked))
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    begin = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        end = state["at"] + F.length(pair["parts"])
        stop = end - len(TURN_CLOSE)
        span = F.struct((stop - F.length(escaped(pair["turns"]["text"]))).alias("start"), stop.alias("end"))
        spans = F.when(pair["turns"]["role"] == ASSISTANT, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    mask = F.aggregate(F.arrays_zip("turns", "parts"), begin, step, lambda state: state["spans"])
    return parts.select("conv_id", F.array_join("parts", "").alias("formatted"), mask.alias("loss_mask"))


def read_back(texts: DataFrame) -> DataFrame:
    """Add ``turns`` (``role``, ``text``) and ``loss_text``, restored from the formatted text and mask alone.

    Escaped texts hold no marks, so splitting at the marks is exact.
    """
    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(len(TURN_OPEN) + 1), F.length(part))
        at = F.instr(body, F.lit(ROLE_END))
        return F.struct(unescaped(F.substring(body, F.lit(1), at - 1)).alias("role"),
                        unescaped(F.substring(body, at + len(ROLE_END), F.length(body))).alias("text"))

    parts = F.split("formatted", rf"\Q{TURN_CLOSE}\E")
    under_mask = F.transform("loss_mask", lambda s: unescaped(
        F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    return texts.withColumn("turns", F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)).withColumn(
        "loss_text", F.array_join(under_mask, ""))


def format_digests(rows: DataFrame) -> DataFrame:
    """Format the conversations in ``rows``, read them back, and digest what came back."""
    restored = read_back(formatted(canonical_turns(rows)))
    per_turn = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return restored.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(per_turn, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
