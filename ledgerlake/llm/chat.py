"""Format conversations as training text with a loss mask, and read the turns back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import summarise_partitions
from ledgerlake.llm.chat_template import compile_template

# Control strings: they open a turn, end its role and end the turn. Instruction marks are kept for prompts.
TURN, SAYS, END = "<s>", "[SAYS]", "</s>"
CONTROL = (TURN, SAYS, END, "[INST]", "[/INST]")

TEMPLATE = (
    "{% for m in messages %}" + TURN + "{{ m.role | escape }}" + SAYS
    + "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    + "{% else %}{{ m.text | escape }}{% endif %}" + END + "{% endfor %}")

# A formatted conversation comes in parts of about so many characters; all but giants are one part.
PART_CHARS = 1 << 20

_FOUND = re.compile("|".join(map(re.escape, CONTROL)))

PARTS = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("part", T.IntegerType()),
    T.StructField("formatted", T.StringType()), T.StructField("loss_from", T.ArrayType(T.IntegerType())),
    T.StructField("loss_to", T.ArrayType(T.IntegerType()))])

DIGEST = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("n_turns", T.LongType()),
    T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
    T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])


def escape(text: str) -> str:
    """``text`` without control strings: back-slashes are doubled, and a single one breaks each control string."""
    return _FOUND.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def format_conversations(turns: DataFrame, template: str = TEMPLATE, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Each conversation rendered by ``template``, with the character spans that bear loss.

    Turns are sorted by number (null first; equal numbers by role and text, so
    repeated rows are repeated turns) and streamed through the compiled template. Returns ``conv_id``, ``part``
    (from 0), ``formatted`` and the parallel ``loss_from`` and ``loss_to`` within the part. A null
    role or text counts as empty; null ids form one conversation; an empty table gives no rows.
    """
    rows = turns.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{turn_col}`").alias("turn"),
                        F.coalesce(F.col(f"`{role_col}`"), F.lit("")).alias("role"),
                        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    rows = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        render = compile_template(template, {"escape": escape})
        messages = ({"id": i, "role": r, "text": t} for b in batches for i, r, t in zip(b["id"], b["role"], b["text"]))
        out: dict[str, list] = {f.name: [] for f in PARTS}
        waiting = 0

        def close(values: tuple) -> None:
            for column, value in zip(out.values(), values):
                column.append(value)

        for conv, group in groupby(messages, key=lambda m: m["id"]):
            texts, starts, ends, chars, part = [], [], [], 0, 0
            for text, bears_loss in render(group):
                if chars >= PART_CHARS:
                    close((conv, part, "".join(texts), starts, ends))
                    yield out
                    out = {f.name: [] for f in PARTS}
                    texts, starts, ends, chars, part, waiting = [], [], [], 0, part + 1, 0
                if bears_loss and text:
                    starts.append(chars)
                    ends.append(chars + len(text))
                texts.append(text)
                chars += len(text)
            close((conv, part, "".join(texts), starts, ends))
            waiting += chars
            if waiting >= PART_CHARS:
                yield out
                out, waiting = {f.name: [] for f in PARTS}, 0
        yield out

    return summarise_partitions(rows, run, PARTS)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and loss text read back from the output of ``format_conversations``, as counts and SHA-256 digests.

    Works on the partitions as they were formatted, in which the parts of a conversation lie together
    and in order. ``turns_sha256`` covers role, line feed, text, line feed of each turn; ``loss_sha256`` the
    unescaped text under the loss mask.
    """
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        parts = (row for b in batches for row in zip(*[b[f.name] for f in PARTS]))
        out: dict[str, list] = {f.name: [] for f in DIGEST}
        for conv, group in groupby(parts, key=lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            open_text = ""
            for _, _, text, starts, ends in group:
                chars += len(text)
                for a, b in zip(starts, ends):
                    said = unescape(text[a:b])
                    loss.update(said.encode("utf-8", "surrogatepass"))
                    loss_chars += len(said)
                *closed, open_text = (open_text + text).split(END)
                for turn in closed:
                    role, said = turn.removeprefix(TURN).split(SAYS)
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode("utf-8", "surrogatepass"))
                    n_turns += 1
            for column, value in zip(out.values(), (conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)):
                column.append(value)
            if len(out["conv_id"]) >= 4096:
                yield out
                out = {f.name: [] for f in DIGEST}
        yield out

    return summarise_partitions(formatted.select(*[f.name for f in PARTS]), run, DIGEST)
