"""Pack tokenised texts into training sequences under several limits at once."""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import summarise_partitions

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space runs (all that Unicode counts as such) too long for the splitting pattern, which backtracks over them.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

# Pieces waiting for a sequence in one task; when as many wait, the open sequences are filled and written.
WAITING_PIECES = 2048

PIECE = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    T.StructField("loss_tokens", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType()))])


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: np.ndarray
    loss: int
    doc_tokens: int


def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE from a file of ``base64(token) rank`` lines.

    Its added tokens, such as an end-of-text mark, come from the JSON file of the same name beside it.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        added = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text. A very long white-space run is one piece, less its last character when other text follows."""
    ids: list[int] = []
    at = 0
    for run in LONG_SPACE.finditer(text):
        before_text = run.end() < len(text) and not text.startswith(tuple(encoding.special_tokens_set), run.end())
        end = run.end() - before_text
        ids += encoding.encode(text[at:run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


def fill_sequences(pieces: list[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Place ``pieces`` in sequences by the dot-product rule of vector bin packing.

    Each sequence repeatedly takes, among the pieces that fit, the one whose
    (tokens, segments, loss tokens) vector has the largest dot product with
    the room left, each dimension scaled by its limit. When none fits,
    the longest waiting piece is cut to the room that is left.
    """
    scale = 1.0 / np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
    need = np.array([[len(p.ids), 1, p.loss] for p in pieces], dtype=float).reshape(-1, 3)
    waiting = np.ones(len(pieces), dtype=bool)
    while waiting.any():
        room = 1.0 / scale
        held: list[Piece] = []
        while waiting.any() and room[0] >= 1 and room[1] >= 1:
            fits = waiting & (need <= room).all(axis=1)
            if fits.any():
                pick = int(np.argmax(np.where(fits, (need * scale) @ (room * scale), -1.0)))
                held.append(pieces[pick])
                room = room - need[pick]
                waiting[pick] = False
                continue
            pick = int(np.argmax(np.where(waiting, need[:, 0], -1.0)))
            whole = pieces[pick]
            per_token = 1 if whole.loss else 0
            take = int(min(room[0], room[2] if per_token else room[0]))
            if take < 1:
                break
            head = Piece(whole.doc_id, whole.start, whole.ids[:take], take * per_token, whole.doc_tokens)
            rest = whole.ids[take:]
            pieces[pick] = Piece(whole.doc_id, whole.start + take, rest, len(rest) * per_token, whole.doc_tokens)
            need[pick] = [len(rest), 1, len(rest) * per_token]
            held.append(head)
            room = room - np.array([take, 1, take * per_token])
        yield held


def cut_to_powers(held: list[Piece]) -> Iterator[list[Piece]]:
    """Split a sequence that is not full into ones whose lengths are powers of two, which need no padding."""
    left = sum(len(p.ids) for p in held)
    queue = list(held)
    while left:
        size = 1 << (left.bit_length() - 1)
        left -= size
        part: list[Piece] = []
        while size:
            p = queue.pop(0)
            take = min(size, len(p.ids))
            per_token = 1 if p.loss else 0
            part.append(Piece(p.doc_id, p.start, p.ids[:take], take * per_token, p.doc_tokens))
            if take < len(p.ids):
                rest = p.ids[take:]
                queue.insert(0, Piece(p.doc_id, p.start + take, rest, len(rest) * per_token, p.doc_tokens))
            size -= take
        yield part


def pack_documents(docs: DataFrame, ranks_path: str, limits: Limits = Limits(), end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", loss_col: str | None = None,
                   with_ids: bool = True) -> DataFrame:
    """Tokenise texts and pack them into sequences with no padding to speak of.

    A document is its token ids followed by ``end_id``; an added token of the vocabulary that
    stands in a text gets its own id. Stretches as long as a
    whole sequence go out at once; remainders wait in the task, at most
    ``WAITING_PIECES`` of them, and fill sequences under the limits on tokens,
    segments and loss-bearing tokens. Sequences that stay short are cut at
    powers of two. Packing runs where the rows are read, so nothing is
    shuffled, and a sequence id names the task's partition and a running number.

    ``loss_col`` says whether a row's tokens bear loss (all do without it, and where it is null). A null
    text is packed as an empty one: its end id alone. Repeated rows are
    packed each time. An empty table gives no rows. ``ids`` is null unless
    ``with_ids`` is set.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"),
                       (F.coalesce(F.col(f"`{loss_col}`"), F.lit(True)) if loss_col else F.lit(True)).alias("loss"))
    if limits.loss_tokens < 1 or limits.segments < 1:
        raise ValueError("a sequence needs room for one segment and one loss-bearing token")

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        encoding = load_encoding(ranks_path)
        whole = min(limits.tokens, limits.loss_tokens)
        number = TaskContext.get().partitionId() << 40
        waiting: list[Piece] = []

        def table(sequences: list[list[Piece]]) -> dict:
            nonlocal number
            out: dict[str, list] = {f.name: [] for f in PIECE}
            for held in sequences:
                offset = 0
                for p in held:
                    values = (p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.doc_tokens, number, offset,
                              p.loss, p.ids.astype(np.int32) if with_ids else None)
                    for column, value in zip(out.values(), values):
                        column.append(value)
                    offset += len(p.ids)
                number += 1
            return out

        def flush() -> list[list[Piece]]:
            done: list[list[Piece]] = []
            for held in fill_sequences(waiting, limits):
                done += [held] if sum(len(p.ids) for p in held) == limits.tokens else cut_to_powers(held)
            waiting.clear()
            return done

        for batch in batches:
            ready: list[list[Piece]] = []
            for doc_id, text, loss in zip(batch["id"], batch["text"], batch["loss"]):
                ids = np.array(token_ids(encoding, text or "") + [end_id], dtype="<u4")
                at = 0
                while loss and whole == limits.tokens and len(ids) - at >= whole or not loss and len(ids) - at >= limits.tokens:
                    size = limits.tokens
                    ready.append([Piece(doc_id, at, ids[at:at + size], size if loss else 0, len(ids))])
                    at += size
                if at < len(ids):
                    waiting.append(Piece(doc_id, at, ids[at:], len(ids) - at if loss else 0, len(ids)))
                if len(waiting) >= WAITING_PIECES:
                    ready += flush()
            yield table(ready)
        yield table(flush())

    return summarise_partitions(rows, run, PIECE)
