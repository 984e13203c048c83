"""Chat formatting at token level.

Every turn becomes its role's opening control token, the ids of its text and
a closing control token.  Control tokens are reserved ids above the
vocabulary, spliced between separately encoded segments, so no text can
produce one.  Where a text spells a control string, a backslash inside it
keeps the written-out conversation unambiguous and is taken out on reading.
The loss mask comes from prefix sums over the control tokens.

    user        [INST]text[/INST]
    assistant   <s>text</s>              the text is under the loss mask
    system      [SYS]text[/SYS]
    any other   [ROLE]name[TEXT]text[/ROLE]
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.byte_bpe import encoding, read_ranks
from touchline.llm.texts import text_groups

#: Control strings; the n-th has the n-th id above the vocabulary.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[ROLE]", "[TEXT]", "[/ROLE]")
#: Opening and closing control string of the roles that have their own.
MARKS = {"assistant": ("<s>", "</s>"), "user": ("[INST]", "[/INST]"), "system": ("[SYS]", "[/SYS]")}
_SPELT = r"(/?s>|/?(?:INST|SYS|ROLE|TEXT)\])"
_PLAIN, _ESCAPED = re.compile(r"([<\[])(\\*)" + _SPELT), re.compile(r"([<\[])\\(\\*)" + _SPELT)


def escape(text: str) -> str:
    """The text with a backslash more in everything that spells a control string."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def turn_ids(encoder: tiktoken.Encoding, role: str, text: str) -> np.ndarray:
    """The ids of one turn, control tokens included."""
    control = lambda mark: np.array([encoder.max_token_value + 1 + CONTROLS.index(mark)], np.uint32)
    encode = lambda part: encoder.encode_to_numpy(escape(part), disallowed_special=())
    if role in MARKS:
        before, after = MARKS[role]
        return np.concatenate([control(before), encode(text), control(after)])
    return np.concatenate([control("[ROLE]"), encode(role), control("[TEXT]"), encode(text), control("[/ROLE]")])


def loss_mask(ids: np.ndarray, first_control: int) -> np.ndarray:
    """True for the ids between an assistant's opening and closing token."""
    begins = ids == first_control + CONTROLS.index("<s>")
    ends = ids == first_control + CONTROLS.index("</s>")
    return (np.cumsum(begins) > np.cumsum(ends)) & ~begins


def format_turns(conversations: DataFrame, ranks_path: str) -> DataFrame:
    """conv_id, turn, ids and loss_mask of every row of ``conversations`` (conv_id, turn, role, text).

    A conversation's rows stand together in one partition in the order of
    their turns (ties: role, then text), so a training sequence is their
    concatenation and a very long conversation never has to fit in one row.
    A null role or text counts as empty; repeated rows are turns of their own.
    """
    ranks = conversations.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for rows, texts in text_groups(batches):
            turns = [turn_ids(encoder, r, t.decode()) for r, t in zip(rows["role"].to_pylist(), texts, strict=True)]
            ids = np.concatenate(turns).astype(np.int32)
            offsets = pa.array(np.cumsum([0, *map(len, turns)], dtype=np.int32))
            masks = np.concatenate([loss_mask(t, encoder.max_token_value + 1) for t in turns])
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (ids, masks)]
            yield pa.RecordBatch.from_arrays(
                [rows["conv_id"], rows["turn"], *lists], ["conv_id", "turn", "ids", "loss_mask"]
            )

    ordered = (
        conversations.select(
            "conv_id", F.col("turn").cast("long").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(assemble, "conv_id long, turn long, ids array<int>, loss_mask array<boolean>")


class Reader:
    """Reads one conversation back from its ids and digests what it finds, turn by turn."""

    def __init__(self, encoder: tiktoken.Encoding):
        self.encoder, self.first = encoder, encoder.max_token_value + 1
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def _text(self, ids: np.ndarray) -> str:
        return self.encoder.decode_bytes(ids.tolist()).decode()

    def add(self, ids: np.ndarray, mask: np.ndarray) -> None:
        at = np.flatnonzero(ids >= self.first)
        marks = [CONTROLS[i - self.first] for i in ids[at].tolist()]
        parts = [self._text(part) for part in np.split(ids, at)[1:] for part in [part[1:]]]
        self.formatted_chars += sum(map(len, marks)) + sum(map(len, parts))
        role = next((r for r, (begin, _) in MARKS.items() if begin == marks[0]), None)
        role, text = (unescape(parts[0]), parts[1]) if role is None else (role, parts[0])
        self.n_turns += 1
        self.turns.update(f"{role}\n{unescape(text)}\n".encode())
        learned = unescape(self._text(ids[mask]))
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def conversation_digests(turns: DataFrame, ranks_path: str) -> DataFrame:
    """What can be read back from the output of :func:`format_turns`, a row for each conversation."""
    ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, current, reader = encoding(ranks.value), None, None
        for batch in batches:
            done = []
            ids, masks = batch["ids"], batch["loss_mask"]
            values, flags = ids.values.to_numpy(), masks.values.to_numpy(zero_copy_only=False)
            offsets = ids.offsets.to_pylist()
            for i, conv_id in enumerate(batch["conv_id"].to_pylist()):
                if reader is None or conv_id != current:
                    if reader:
                        done.append((current, *reader.row()))
                    current, reader = conv_id, Reader(encoder)
                reader.add(values[offsets[i] : offsets[i + 1]], flags[offsets[i] : offsets[i + 1]])
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
        if reader:
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip((current, *reader.row()), kinds)], names)

    return turns.select("conv_id", "ids", "loss_mask").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
