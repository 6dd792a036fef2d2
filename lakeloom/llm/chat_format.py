"""Format conversations as training text with a loss mask, and read the turns back from it."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.templates import as_text, compile_template

# Strings with a meaning of their own in the formatted text.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for turn in turns %}<s>[INST]{{ turn.role | escape }}[/INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}"
)
FOUND = re.compile("|".join(map(re.escape, CONTROL)))
TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.S)


def escape(text: str | None) -> str:
    """``text`` without control strings: a backslash goes into each, and backslashes are doubled."""
    return FOUND.sub(lambda m: m[0][0] + "\\" + m[0][1:], as_text(text).replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


def format_conversations(
    rows: DataFrame,
    template: str = TEMPLATE,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """(conv_id, formatted, loss_spans): one row per conversation.

    Turns follow ``turn_col`` (null first; ties by role, then text); repeated
    rows are turns of their own and null roles and texts are empty. The
    template sees them as ``turns``, each with role and text, and has the
    filter ``escape``. ``loss_spans`` are (start, end) code points of the text
    under generation markers. Rows with a null conversation id form one
    conversation. Other columns are ignored; an empty table gives no rows. A
    conversation is one training example, so its text has to fit into a task.
    """
    compile_template(template, {"escape": escape})  # a faulty template fails here, not in a task
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    convs = rows.select(F.col(conv_col).alias("conv_id"), turn.alias("turn")).groupBy("conv_id")
    convs = convs.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})
        for batch in batches:
            done = [render({"turns": turns}) for turns in batch.column(1).to_pylist()]
            texts = pa.array([text for text, _ in done], pa.string())
            marked = pa.array([[{"start": a, "end": b} for a, b in found] for _, found in done], spans)
            yield pa.record_batch([batch.column(0), texts, marked], names=["conv_id", "formatted", "loss_spans"])

    kind = convs.schema["conv_id"].dataType.simpleString()
    return convs.mapInArrow(run, f"conv_id {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")


def parse_formatted(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a conversation formatted with ``TEMPLATE``."""
    return [(unescape(role), unescape(said)) for role, said in TURN.findall(text)]


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Per conversation: the number of turns and a SHA-256 of role, newline, text,
    newline of each; length and SHA-256 of the unescaped text under the loss
    mask; and the length of the formatted text. Lengths are in code points.
    """
    formatted = format_conversations(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = parse_formatted(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((len(turns), digest(said), len(learned), digest(learned), len(text)))
            columns = [pa.array(list(c)) for c in zip(*rows, strict=True)]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            if rows:
                yield pa.record_batch([batch.column(0), *columns], names=names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(run, f"conv_id {kind}, {columns}")
