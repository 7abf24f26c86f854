"""Documents packed into training sequences of a fixed number of tokens.

Only the lengths of the pieces matter for packing, and there are no more distinct lengths than
tokens in a sequence. So the number of pieces of each length goes to the Spark driver, which works
out which lengths to combine by minimum bin slack: it places the longest remaining piece and finds,
by subset sums kept as bits of one integer, the lengths that fill the rest of the sequence best.
A combination is repeated until one of its lengths runs out, so the plan has at most as many
combinations as there are lengths, for any number of documents. Spark then numbers the pieces of
each length and looks up their places.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tablelearn.llm.stored import stored
from tablelearn.llm.words import WordTable, text_blocks
from tablelearn.sources.tables import read_table

CAPACITY = 2048
#: The token after each document.
SEPARATOR = 0
#: About how many pieces of one length a task numbers.
NUMBERED_TOGETHER = 50_000


@lru_cache(maxsize=1)
def loaded_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer that all tasks of a Python worker share."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
    return Tokenizer.from_str(tokenizer_json)


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    That gives the tokens of the whole text with any tokenizer that drops white space.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = loaded_tokenizer(tokenizer_json)
        whole, apart = self._ids([b"Two words."])[0], self._ids([b"Two", b"words", b"."])
        if whole != b"".join(apart):
            raise ValueError("the tokenizer has to drop white space and part words from marks")
        # The model takes plain lower-case letters as they are, several times faster than the
        # tokenizer with its Unicode normalisation.
        self._lowers = self._plain_ids(b"words") == self._ids([b"WORDS"])[0]
        self._words = WordTable(self._describe, limit=200_000)

    def _plain_ids(self, word: bytes) -> bytes:
        return array("I", [token.id for token in self._tokenizer.model.tokenize(word.decode())]) \
            .tobytes()

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """Each word's tokens as 32-bit integers; bytes take a third of the memory of lists."""
        texts = [word.decode("utf-8", "surrogatepass") for word in words]
        return [array("I", own.ids).tobytes() for own in
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _stays_letters(self, word: bytes) -> bool:
        """Whether the tokenizer sees only letters, too; a dotted capital I, for one, becomes a
        letter and a combining dot, which belongs to the mark behind it."""
        text = word.decode("utf-8", "replace")
        normalizer = self._tokenizer.normalizer
        return text.isalpha() and (not normalizer or normalizer.normalize_str(text).isalpha())

    def _part_ids(self, parts: list[bytes]) -> None:
        """Encode what isn't known yet."""
        fresh = list({part for part in parts if part not in self._parts})
        plain = [part for part in fresh if self._lowers and part.isalpha() and part.islower()]
        for part in plain:
            self._parts[part] = self._plain_ids(part)
        others = [part for part in fresh if part not in self._parts]
        self._parts.update(zip(others, self._ids(others)))

    def _describe(self, words: list[bytes]) -> np.ndarray:
        """Where each word's tokens start among all tokens seen, and how many they are."""
        if not words:
            self._tokens = np.zeros(0, dtype="<u4")
            self._parts: dict[bytes, bytes] = {}
        # Letters and the marks behind them are encoded apart, and each only once.
        cores = [word.rstrip(b".,;:!?*#$%&") for word in words]
        cores = [core if core.isalpha() or self._stays_letters(core) else word
                 for core, word in zip(cores, words)]
        ends = [word[len(core):] for core, word in zip(cores, words)]
        self._part_ids(cores)
        self._part_ids(ends)
        found = [self._parts[core] + self._parts[end] if end else self._parts[core]
                 for core, end in zip(cores, ends)]
        counts = np.array([len(own) for own in found], dtype=np.int64) // 4
        starts = len(self._tokens) + counts.cumsum() - counts
        tokens = np.frombuffer(b"".join(found), dtype=np.uint32).astype("<u4")
        self._tokens = np.concatenate([self._tokens, tokens])
        return np.stack([starts, counts], axis=1).reshape(-1, 2)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The tokens of each text and a separator."""
        data = [text.encode("utf-8", "surrogatepass") for text in texts]
        numbers, edges = self._words.number(
            [own.lower() for own in data] if self._lowers else data)
        starts, counts = self._words.rows[numbers].T
        ends = counts.cumsum()
        at = np.arange(counts.sum()) + np.repeat(starts - (ends - counts), counts)
        tokens, ends = self._tokens[at], np.append(0, ends)[edges]
        for start, end in zip(ends, ends[1:]):
            yield np.append(tokens[start:end], np.array([SEPARATOR], dtype="<u4"))


def token_pieces(documents: DataFrame, tokenizer_json: str,
                 capacity: int = CAPACITY) -> DataFrame:
    """The tokens of every document and a separator, cut into pieces of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``
    and ``ids`` (32-bit little-endian integers). A missing text counts as empty, so every row of
    ``documents`` has at least one piece.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Its words are forgotten with the task, so that the worker's next job has their memory.
        encoder = WordEncoder(tokenizer_json)
        for batch in batches:
            row = 0
            for block in text_blocks(batch.column(1).to_pylist()):
                rows: list[tuple] = []
                for row, ids in enumerate(encoder.encode(block), row):
                    rows += [(row, piece, start, min(capacity, len(ids) - start),
                              ids[start:start + capacity].tobytes())
                             for piece, start in enumerate(range(0, len(ids), capacity))]
                row += 1
                owner, piece, start, length, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary")


def fullest(room: int, counts: dict[int, int]) -> dict[int, int]:
    """The available lengths whose sum comes closest to ``room`` without exceeding it.

    Bit ``s`` of ``reached`` says whether some choice of the lengths seen so far sums to ``s``.
    """
    mask, reached = (1 << (room + 1)) - 1, 1
    steps = []
    for length in sorted((x for x, count in counts.items() if count and x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = reached | (reached << length) & mask
            if grown == reached:
                break
            steps.append((length, reached))
            reached = grown
        if reached >> room:
            break
    total = reached.bit_length() - 1
    chosen: dict[int, int] = {}
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple]:
    """Combinations of lengths, each with the number of sequences filled that way."""
    counts = dict(counts)
    plan = []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest(capacity - longest, counts)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[length] // copies for length, copies in chosen.items())
        for length, copies in chosen.items():
            counts[length] -= copies * times
            if not counts[length]:
                del counts[length]
        plan.append((chosen, times))
    return plan


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence each belongs to, ``sequence_id``, and its place there,
    ``offset``.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``; other columns stay. Sequences have no
    gaps. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    counts = {length: count for length, count in pieces.groupBy("length").count().collect()}
    shelves, sequence = [], 0
    numbered = dict.fromkeys(counts, 0)
    for chosen, times in packing_plan(counts, capacity):
        offset = 0
        for length, copies in chosen.items():
            first = numbered[length]
            numbered[length] += copies * times
            shelves.append((length, first, numbered[length], copies, sequence, offset))
            offset += length * copies
        sequence += times
    shelves = spark.createDataFrame(
        shelves, "length long, first long, end long, copies long, sequence long, place long")

    # The number of a piece among those of its length: its number in its group, and all before.
    groups = 1 + sum(counts.values()) // NUMBERED_TOGETHER
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = grouped.groupBy("length", "group").count().select(
        "length", "group", (F.sum("count").over(Window.partitionBy("length").orderBy("group"))
                            - F.col("count")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece"))
    number = F.col("number") - F.col("first")
    return (grouped.withColumn("inside", inside - 1).join(before, ["length", "group"])
            .withColumn("number", F.col("before") + F.col("inside"))
            # At most one row for each length in each combination.
            .join(F.broadcast(shelves), "length")
            .where("number >= first AND number < end")
            .select(*pieces.columns,
                    (F.col("sequence") + F.floor(number / F.col("copies"))).alias("sequence_id"),
                    (F.col("place") + number % F.col("copies") * F.col("length")).alias("offset")))


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, its tokens as ``ids``, and ``doc_ids`` in order."""
    own = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(own.alias("own")).select(
        "sequence_id",
        F.aggregate("own.ids", F.lit(b""), lambda all, ids: F.concat(all, ids)).alias("ids"),
        F.col("own.doc_id").alias("doc_ids"))


def tokenizer_definition(path: str | None = None) -> str:
    """A tokenizer file's content; by default that of ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of every document went, with a checksum of each piece's tokens."""
    pieces = token_pieces(read_table(spark, root, "documents"), tokenizer_definition())
    return packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
