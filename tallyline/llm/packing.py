"""Packing tokenized documents into sequences of one length, with little padding.

Documents are cut into pieces no longer than a sequence. Pieces are dealt at random into
groups of a bounded size, and each group is packed on its own by first-fit decreasing: the
longest piece first, each into the first sequence with room. A tournament tree over the
room left in each sequence finds that one in logarithmic time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm.buckets import map_runs

GROUP = 8192  # pieces packed together, on average
END = 0  # the id that ends every document
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # how GPT-2 cuts words


@cache
def byte_tokenizer(path: str, end_of_text: str = "<|endoftext|>") -> tiktoken.Encoding:
    """The tokenizer of a file of ranks, loaded once in each Python worker.

    A line holds a token in base 64 and its id. ``end_of_text`` gets the next free id.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {end_of_text: max(ranks.values()) + 1}
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


@cache
def _patient_tokenizer(path: str) -> Tokenizer:
    """The same vocabulary in the tokenizers library, from the file of that name ending in .json."""
    return Tokenizer.from_file(f"{os.path.splitext(path)[0]}.json")


def _encoded(text: str, tokenizer: tiktoken.Encoding) -> np.ndarray:
    try:
        return tokenizer.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its regular expression gives up on about a million spaces in a row
        ids = _patient_tokenizer(tokenizer.name).encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype=np.uint32)


def token_ids(texts: list[str | None], tokenizer: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, each followed by ``END``, and where each text's ids start, with the end last."""
    end = np.array([END], dtype=np.uint32)
    ids = [x for text in texts for x in (_encoded(text or "", tokenizer), end)]
    sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
    return np.concatenate([end[:0], *ids]), np.append(0, np.cumsum(sizes)[1::2])


def pieces(documents: DataFrame, tokenizer: str, length: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids cut into pieces of at most ``length``.

    Columns: the id, ``start`` (ids before the piece), ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit). A null or empty text has the ending id alone; repeated
    rows are documents of their own. ``tokenizer`` is a file of ranks every executor can read.
    """
    key = documents.schema[id].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_tokenizer(tokenizer)
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                part = batch.slice(k, 1024)
                ids, at = token_ids(part.column("text").to_pylist(), model)
                tokens = np.diff(at)
                counts = -(-tokens // length)
                row = np.repeat(np.arange(len(tokens)), counts)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
                size = np.minimum(length, tokens[row] - start)
                bounds = np.append(at[row] + start, at[-1])
                columns = {
                    "id": part.column("id").take(pa.array(row)),
                    "start": pa.array(start),
                    "length": pa.array(size),
                    "doc_tokens": pa.array(tokens[row]),
                    "ids": pa.BinaryArray.from_buffers(
                        pa.binary(), len(row), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)]
                    ),
                }
                yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    schema = f"id {key}, start long, length long, doc_tokens long, ids binary"
    return rows.mapInArrow(task, schema).withColumnRenamed("id", id)


def first_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, longest first, in the first sequence with room for it.

    ``lengths`` come in falling order. Leaves of the tree are sequences; each inner node
    holds the most room below it.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    most = [room] * (2 * leaves)
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for k, length in enumerate(lengths.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if most[node] < length:
                node += 1
        sequence[k], offset[k] = node - leaves, room - most[node]
        most[node] -= length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
    return sequence, offset


def pack(cut: DataFrame, length: int, id: str = "doc_id", seed: int = 0) -> DataFrame:
    """``cut`` with the ``sequence_id`` and ``offset`` of each piece; it should be a stored table, as it is read twice.

    Needs ``id``, ``start`` and ``length``, none above the sequence's length. Columns that
    ``cut`` also has, such as the ids themselves, travel along; those named like the new ones
    are replaced. Reruns agree.
    """
    cut = cut.drop("sequence_id", "offset")
    groups = max(1, -(-cut.count() // GROUP))
    dealt = cut.withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), F.col(id), F.col("start")), F.lit(groups)))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in dealt.schema)}, sequence_id long, offset long"

    def task(table: pa.Table, starts: np.ndarray) -> pa.Table:
        lengths, group = table.column("length").to_numpy(), table.column("_group").to_numpy()
        found = [first_fit(lengths[a:b], length) for a, b in zip(starts[:-1], starts[1:], strict=True)]
        sequence = (group << 32) + np.concatenate([x for x, _ in found])
        offset = np.concatenate([x for _, x in found])
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    order = [F.col("length").desc(), F.col(id), F.col("start")]
    return map_runs(dealt, ["_group"], task, schema, order).drop("_group")
