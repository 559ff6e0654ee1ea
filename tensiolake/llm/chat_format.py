"""Conversations as token ids for training a chat model, with the assistant's texts as the loss mask.

A turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break. Each segment is
encoded on its own and the two control tokens are put between as reserved ids, so no text can produce
them. Control strings that stand in a text are also escaped, reversibly, so that the rendered
text can be split safely. Running sums of segment lengths give each turn its place in the
conversation's ids and the mask its bounds.

Turns are encoded where they lie and then sorted by conversation, so even a huge conversation is encoded by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the vocabulary's texts are split before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    r"""``text`` without ``<|``: a backslash goes between, one more where some already stand."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line: also line breaks are escaped, as its line ends there."""
    return escape(role.replace("\\", r"\\").replace("\n", r"\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    free = max(merges.values()) + 1
    return tiktoken.Encoding("chat", pat_str=WORDS, mergeable_ranks=merges, special_tokens={START: free, END: free + 1})


def load_ranks(path: str) -> bytes:
    """The content of a ``.tiktoken`` file; the two ids after its last one mark turns."""
    with open(path, "rb") as file:
        return file.read()


def _encoder(ranks: bytes):
    def encode(batches):
        model = _encoding(ranks)
        start, end = (model.encode_single_token(x) for x in (START, END))
        line = model.encode_ordinary("\n")
        for batch in batches:
            ids, first, last = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                head, body = model.encode_ordinary(escape_role(role) + "\n"), model.encode_ordinary(escape(text))
                ids.append([start, *head, *body, end, *line])
                first.append(1 + len(head))
                last.append(1 + len(head) + len(body))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(ids, pa.list_(pa.int32())), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                                             names=["row", "ids", "first", "last"])

    return encode


def format_conversations(turns: DataFrame, ranks: bytes) -> DataFrame:
    """The turns of all conversations as token ids, in order.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Returns one row per turn: conv_id, position
    (from 0), ids, first_token (place of its first id among the conversation's ids), and loss_from and loss_to (the
    assistant's text lies at first_token <= loss_from <= i < loss_to; null for other roles). Turns are ordered by turn, null
    first, ties by role and text. A null role or text counts as empty. Repeated rows are turns of their own, and
    rows without conv_id are one conversation. An empty table gives an empty result.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    row = F.struct("conv_id", "turn", text("role").alias("role"), F.left(text("text"), F.lit(100)).alias("start"))  # enough to order most ties
    schema = turns.select(row.alias("row")).schema.add("ids", T.ArrayType(T.IntegerType())).add("first", "long").add("last", "long")
    encoded = turns.select(row.alias("row"), text("role").alias("role"), text("text").alias("text")).mapInArrow(_encoder(ranks), schema).select("row.*", "ids", "first", "last")
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "start", "ids")
    before = F.coalesce(F.sum(F.size("ids")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")
    placed = encoded.withColumn("position", F.row_number().over(order) - 1).withColumn("first_token", before)
    loss = F.col("role") == "assistant"
    return placed.select("conv_id", "position", "ids", "first_token", F.when(loss, F.col("first_token") + F.col("first")).alias("loss_from"),
                         F.when(loss, F.col("first_token") + F.col("last")).alias("loss_to"))


def training_examples(formatted: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ids and loss_mask (1 where the assistant's text lies, else 0)."""
    inside = lambda i, x: ((i + x["first_token"] >= x["loss_from"]) & (i + x["first_token"] < x["loss_to"])).cast("int")
    mask = lambda x: F.transform(x["ids"], lambda _, i: F.coalesce(inside(i, x), F.lit(0)))
    rows = formatted.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "ids", "first_token", "loss_from", "loss_to"))).alias("turns"))
    return rows.select("conv_id", F.flatten(F.transform("turns", lambda x: x["ids"])).alias("ids"), F.flatten(F.transform("turns", mask)).alias("loss_mask"))


def _reader(ranks: bytes, schema: pa.Schema):
    def read(batches):
        model = _encoding(ranks)
        end = model.encode_single_token(END)
        state, out = None, []
        for batch in batches:
            for turn in batch.to_pylist():
                if turn["position"] == 0:
                    if state:
                        out.append(_summary(*state))
                    state = [turn["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = turn["ids"]
                role, text = model.decode(ids[1:ids.index(end)]).split("\n", 1)
                state[1] += 1
                state[2].update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
                if turn["loss_from"] is not None:
                    learned = unescape(model.decode(ids[turn["loss_from"] - turn["first_token"]:turn["loss_to"] - turn["first_token"]]))
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(model.decode(ids))
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if state:
            yield pa.RecordBatch.from_pylist([_summary(*state)], schema)

    return read


def _summary(conv_id, n_turns, turns, loss_chars, loss, chars):
    return {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(),
            "formatted_chars": chars}


def read_back(formatted: DataFrame, ranks: bytes, stored: bool = False) -> DataFrame:
    """Decode formatted conversations and digest what they say, to compare with the original.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break of each turn), loss_chars and loss_sha256
    (all text under the loss mask) and formatted_chars (of the rendered text). Takes the rows as ``format_conversations`` leaves
    them, each conversation in order; pass ``stored`` for rows that were written and read again. Turns are decoded one by
    one, so memory doesn't grow with a conversation.
    """
    if stored:
        formatted = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    id_type = formatted.schema["conv_id"].dataType
    kind = pa.int64() if id_type.simpleString() == "bigint" else pa.int32() if id_type.simpleString() == "int" else pa.string()
    schema = pa.schema([("conv_id", kind), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])
    return formatted.mapInArrow(_reader(ranks, schema), f"conv_id {id_type.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
                                                        "loss_sha256 string, formatted_chars long")
