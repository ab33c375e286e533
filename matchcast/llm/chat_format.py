"""Render conversations for training and mark the tokens that carry loss.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line
break.  The three marks are special tokens, so no token spans a mark and a text.
Inside roles and texts every ``<`` followed by bars gets one bar more; a text
can then never contain a mark, and taking the bar away gives it back.

A conversation may be larger than a row or a worker can hold.  A long one is
therefore cut between turns into blocks, which several tasks write.  No token
spans two turns, so the blocks' tokens are those of the whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
#: A conversation with more characters is cut into blocks of about so many.
BLOCK_CHARS = 1 << 20
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL)
_tokenizers: dict[str, object] = {}


def escape(text: str) -> str:
    return re.sub(r"<(\|+)", r"<|\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\|(\|+)", r"<\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted conversation, and ``[start, stop)`` of each trained text in it, in order."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def loss_mask(starts: np.ndarray, stops: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens overlap a span; tokens and spans are both sorted, so each span is two binary searches."""
    change = np.zeros(len(starts) + 1, np.int64)
    spans = spans[spans[:, 1] > spans[:, 0]]
    first = np.searchsorted(stops, spans[:, 0], side="right")
    np.add.at(change, first, 1)
    np.add.at(change, np.maximum(first, np.searchsorted(starts, spans[:, 1], side="left")), -1)
    return np.cumsum(change)[:-1] > 0


def masked_texts(formatted: str, starts: np.ndarray, stops: np.ndarray, mask: np.ndarray) -> list[str]:
    """The unescaped text under each unbroken run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return [unescape(formatted[starts[a] : stops[b - 1]]) for a, b in edges.reshape(-1, 2)]


def _tokenizer(path: str):
    if path not in _tokenizers:
        from tokenizers import Tokenizer

        own = Tokenizer.from_file(path)
        own.add_special_tokens([START, SEPARATOR, END])
        _tokenizers[path] = own
    return _tokenizers[path]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _turns_in_order(conversations: DataFrame, block_chars: int) -> DataFrame:
    """``(conv_id, long, role, text)``, sorted; only long conversations reach over several partitions."""
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    chars = F.sum(F.length("role") + F.length("text"))
    long = turns.groupBy(F.col("conv_id").alias("long_id")).agg(chars.alias("chars")).where(F.col("chars") > block_chars)
    marked = turns.join(long.select("long_id", F.lit(True).alias("long")), F.expr("conv_id <=> long_id"), "left")
    marked = marked.select("conv_id", F.coalesce("long", F.lit(False)).alias("long"), "turn", "role", "text")
    # The start of a text orders like the text, and the driver samples these keys.
    within = [F.when(F.col("long"), key) for key in (F.col("turn"), F.col("role"), F.substring("text", 1, 64))]
    partitions = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        marked.repartitionByRange(partitions, "conv_id", *within)
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "long", "role", "text")
    )


def _blocks(batches: Iterator[pa.RecordBatch], block_chars: int) -> Iterator[tuple[int | None, int | None, list[tuple[str, str]]]]:
    """``(conv_id, block, turns)`` from sorted turns; ``block`` is null for a conversation in one piece."""
    first = TaskContext.get().partitionId() << 32
    own, turns, chars, made = None, [], 0, 0
    for batch in batches:
        for conv_id, long, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if turns and (own != (conv_id, long) or long and chars >= block_chars):
                yield own[0], first + made if own[1] else None, turns
                turns, chars, made = [], 0, made + 1
            own = conv_id, long
            turns.append((role, text))
            chars += len(role) + len(text)
    if turns:
        yield own[0], first + made if own[1] else None, turns


def format_conversations(conversations: DataFrame, tokenizer_path: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(conv_id, block, formatted, ids, starts, stops, loss_mask)``: one row for each conversation, or block of a long one.

    Turns come in order of ``turn`` (nulls first), then role and text; repeated
    rows are repeated turns.  A null role or text counts as empty.  Tokens have
    the character range they stand for in ``formatted``.  Rows without
    ``conv_id`` form one conversation.  ``block`` is null for a conversation in
    one row; the rows of a longer one, in ascending order of ``block``, follow
    on each other without a gap in the text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)

        def encoded(rows: list[tuple[int | None, int | None, str, np.ndarray]]) -> pa.RecordBatch:
            conv_ids, blocks, texts, spans = zip(*rows)
            encodings = tokenizer.encode_batch(list(texts), add_special_tokens=False)
            ranges = [np.array(e.offsets, np.int32).reshape(-1, 2) for e in encodings]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(conv_ids, pa.int64()),
                    pa.array(blocks, pa.int64()),
                    pa.array(texts, pa.string()),
                    pa.array([e.ids for e in encodings], pa.list_(pa.int32())),
                    pa.array([r[:, 0] for r in ranges], pa.list_(pa.int32())),
                    pa.array([r[:, 1] for r in ranges], pa.list_(pa.int32())),
                    pa.array([loss_mask(r[:, 0], r[:, 1], own) for r, own in zip(ranges, spans)], pa.list_(pa.bool_())),
                ],
                names=["conv_id", "block", "formatted", "ids", "starts", "stops", "loss_mask"],
            )

        waiting, chars = [], 0
        for conv_id, block, turns in _blocks(batches, block_chars):
            waiting.append((conv_id, block, *render(turns)))
            chars += len(waiting[-1][2])
            if len(waiting) == 128 or chars >= BLOCK_CHARS:
                yield encoded(waiting)
                waiting, chars = [], 0
        if waiting:
            yield encoded(waiting)

    return _turns_in_order(conversations, block_chars).mapInArrow(
        encode,
        "conv_id long, block long, formatted string, ids array<int>, starts array<int>, stops array<int>, loss_mask array<boolean>",
    )


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from their text, token ranges and mask.

    ``turns_sha256`` is of role, line break, text, line break for each turn;
    ``loss_sha256`` of all text under the mask, unescaped.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digests of whole conversations; of blocks the texts, as a digest goes on from one to the next."""
        for batch in batches:
            rows = []
            for conv_id, block, text, *tokens in zip(*(batch.column(c) for c in ("conv_id", "block", "formatted", "starts", "stops", "loss_mask"))):
                text, whole = text.as_py(), block.as_py() is None
                turns = parse(text)
                said = "".join(f"{r}\n{t}\n" for r, t in turns)
                trained = "".join(masked_texts(text, *(t.values.to_numpy(zero_copy_only=False) for t in tokens)))
                kept = (_sha256(said), _sha256(trained)) if whole else (said, trained)
                rows.append((conv_id.as_py(), block.as_py(), len(turns), kept[0], len(trained), kept[1], len(text)))
            if rows:
                yield _batch(rows, ["conv_id", "block", *names])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each conversation, from its blocks in order."""
        own, sizes, digests = None, None, ()
        finished = lambda: (own, sizes[0], digests[0].hexdigest(), sizes[1], digests[1].hexdigest(), sizes[2])
        for batch in batches:
            done = []
            for conv_id, block, n_turns, said, loss_chars, trained, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if sizes and (block is None or conv_id != own):
                    done.append(finished())
                    sizes = None
                if block is None:
                    done.append((conv_id, n_turns, said, loss_chars, trained, chars))
                    continue
                if not sizes:
                    own, sizes, digests = conv_id, (0, 0, 0), (hashlib.sha256(), hashlib.sha256())
                sizes = tuple(a + b for a, b in zip(sizes, (n_turns, loss_chars, chars)))
                for digest, text in zip(digests, (said, trained)):
                    digest.update(text.encode())
            if done:
                yield _batch(done, ["conv_id", *names])
        if sizes:
            yield _batch([finished()], ["conv_id", *names])

    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    _batch = lambda rows, names: pa.RecordBatch.from_arrays(
        [pa.array(c, pa.string() if n.endswith("sha256") else pa.int64()) for n, c in zip(names, zip(*rows))], names=names
    )
    partitions = int(formatted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        formatted.drop("ids")
        .mapInArrow(read, f"conv_id long, block long, {columns}")
        .repartition(partitions, "conv_id")
        .sortWithinPartitions("conv_id", "block")
        .mapInArrow(join, f"conv_id long, {columns}")
    )
