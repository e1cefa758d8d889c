"""Format chat turns as token ids with a loss mask, and read them back.

Each turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and
a line break. Role and text are encoded on their own and the two marks are put
between them as reserved ids, so no text can forge a mark; control strings inside
texts are also escaped, reversibly, so that the plain-text form stays safe.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrev.llm.bpe import codec

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts the model learns to write.
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    r"""Break every ``<|`` with a backslash; ``<\|`` gets one more, and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def format_turns(df: DataFrame, tokenizer: str, role: str = "role", text: str = "text") -> DataFrame:
    """Add ``token_ids`` (packed 32-bit ids) and ``loss_mask`` (one byte for each id) to every turn.

    The turns of a conversation follow each other without anything between, so
    their ids and masks can simply be joined. Null roles and texts are empty.
    The ids after the tokenizer's last one stand for the two marks. Other columns
    stay; those named like the new ones are replaced.
    """

    @F.arrow_udf("struct<token_ids:binary,loss_mask:binary>")
    def formatted(roles: pa.Array, texts: pa.Array) -> pa.Array:
        own = codec(tokenizer)
        start, end = (np.array([len(own.token_bytes) + i], "<u4") for i in (0, 1))
        line_break = own.encode("\n")
        ids, masks = [], []
        for r, t in zip(roles.to_pylist(), texts.to_pylist(), strict=True):
            content = own.encode(escape(t or ""))
            parts = [start, own.encode(_role_line(r or "") + "\n"), content, end, line_break]
            at = np.cumsum([0, *map(len, parts)])
            step = np.zeros(at[-1] + 1, np.int8)
            if r == LEARNED_ROLE and len(content):
                step[at[2]], step[at[3]] = 1, -1
            ids.append(np.concatenate(parts).tobytes())
            masks.append(np.cumsum(step[:-1], dtype=np.int8).tobytes())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(masks, pa.binary())], ["token_ids", "loss_mask"])

    made = df.withColumn("_turn", formatted(F.col(role), F.col(text)))
    return made.withColumns({c: F.col(f"_turn.{c}") for c in ("token_ids", "loss_mask")}).drop("_turn")


def read_turns(df: DataFrame, tokenizer: str) -> DataFrame:
    """Read role, text, the text under the loss mask and the formatted length back from the ids and masks."""

    @F.arrow_udf("struct<role:string,text:string,loss_text:string,formatted_chars:bigint>")
    def read(packed: pa.Array, masks: pa.Array) -> pa.Array:
        own = codec(tokenizer)
        marks = (len(own.token_bytes), len(own.token_bytes) + 1)
        rows = []
        for p, m in zip(packed.to_pylist(), masks.to_pylist(), strict=True):
            ids, under = np.frombuffer(p, "<u4"), np.frombuffer(m, np.int8) > 0
            end = int(np.flatnonzero(ids == marks[1])[0])
            body, tail = own.decode(ids[1:end]), own.decode(ids[end + 1 :])
            line, _, text = body.partition("\n")
            rows.append({
                "role": _role_of(line), "text": unescape(text), "loss_text": unescape(own.decode(ids[under])),
                "formatted_chars": len(START) + len(body) + len(END) + len(tail),
            })
        kind = pa.struct([("role", pa.string()), ("text", pa.string()), ("loss_text", pa.string()), ("formatted_chars", pa.int64())])
        return pa.array(rows, kind)

    names = ("role", "text", "loss_text", "formatted_chars")
    back = df.withColumn("_turn", read(F.col("token_ids"), F.col("loss_mask")))
    return back.withColumns({c: F.col(f"_turn.{c}") for c in names}).drop("_turn")


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digest_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """One row for each conversation: its number of turns, and digests and lengths of what was read back.

    Turns are taken in order; equal turn numbers go by role and text. All turns
    of a conversation stream through one task, which keeps only running digests.
    Turns without a conversation id form one conversation.
    """
    ordered = (
        turns.select(F.col(conversation).cast("long").alias("conv_id"), F.col(turn).alias("turn"), "role", "text", "loss_text", "formatted_chars")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or state[0] != row["conv_id"]:
                    done += [state] if state else []
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(f"{row['role']}\n{row['text']}\n".encode())
                state[3] += len(row["loss_text"])
                state[4].update(row["loss_text"].encode())
                state[5] += row["formatted_chars"]
            yield _digest_rows(done)
        if state:
            yield _digest_rows([state])

    return ordered.mapInArrow(digest, _DIGESTS)


def _digest_rows(states: list[list]) -> pa.RecordBatch:
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    columns = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in c] for c in zip(*states, strict=True)] or [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=list(names))
