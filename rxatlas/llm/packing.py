"""Best-fit packing of tokenised documents into fixed-length sequences.

The plan is made over the histogram of piece lengths, which has at most one
entry for each length, never over the documents: best-fit decreasing places
whole groups of equal pieces into groups of equally filled sequences.  The
documents then take the planned slots by their rank within their length.
"""

from __future__ import annotations

import bisect
import functools
import re
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.llm.common import stored

SEPARATOR = 0
KNOWN_WORDS = 150_000  # words that a worker remembers, twice as many at most: some 60 MB
STOPS = ".,;:!?)"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"  # lower-cased one by one and never joined with their neighbours
PLAIN_WORD = re.compile(rf"^([{LETTERS}]+)([{STOPS}]?)$", re.MULTILINE)
# Words of such letters and printable ASCII, and the parts that the tokenizer splits them into.
COMMON_WORD = re.compile(rf"[!-~{LETTERS}]+")
PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")


class WordTokens:
    """Token ids of texts through a memory of words.

    The tokenizer never joins characters across a space or line break, so a
    text's ids are those of its blank-separated words in order.  A plain word has
    the ids of its letters in lower case, then those of the stop after it; most
    others have those of the parts that the tokenizer splits them into.  Words and are tokenised once while they are remembered; those not met for a while are
    forgotten.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        # The model reads bytes as characters of its own.
        bytes_ = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.characters = {i: bytes_.pre_tokenize_str(chr(i))[0][0] for i in range(0xC0, 0x100)}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        """Ids of one part in lower case, which the model alone can tell."""
        known = self.recent.get(part) or self.older.get(part)
        if known is None:
            tokens = self.model.tokenize(part if part.isascii() else part.translate(self.characters))
            known = self.recent[part] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return known

    def _other(self, word: str) -> bytes:
        """Ids of a word that is not plain; the whole tokenizer reads rare letters and its own special strings."""
        if COMMON_WORD.fullmatch(word) and "<|" not in word:
            return b"".join(map(self._part, PARTS.findall(word.lower())))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _remember(self, words: set[str]) -> None:
        new = words.difference(self.recent)
        again = new.intersection(self.older)
        self.recent.update((word, self.older[word]) for word in again)
        new -= again
        stops = {"": b"", **{stop: self._part(stop) for stop in STOPS}}
        for word, stop in PLAIN_WORD.findall("\n".join(new)):
            self.recent[word + stop] = self._part(word.lower()) + stops[stop]
        self.recent.update([(word, self._other(word)) for word in new.difference(self.recent)])

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.recent) > KNOWN_WORDS:
            self.recent, self.older = {}, self.recent
        words = [text.replace("\n", " ").split(" ") for text in texts]
        self._remember(set().union(*words))
        return [b"".join(map(self.recent.__getitem__, own)) for own in words]


@functools.lru_cache(maxsize=1)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """One tokenizer with its memory for each worker process."""
    return WordTokens(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Tokenised pieces of all documents: ids of the text, then a separator.

    Only documents longer than ``capacity`` are cut.  A null text counts as
    empty: it yields the separator alone.  Returns ``doc_id, piece, start,
    length, ids_crc32`` and, on request, ``ids``.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    end = np.array([SEPARATOR], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left
        encode = word_tokens(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                part = batch.slice(at, 500)
                texts = [text or "" for text in part["text"].to_pylist()]
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(texts)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        row = (doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own))
                        rows.append((*row, np.frombuffer(own, "<i4")) if with_ids else row)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a length histogram.

    Returns slots as (length, first, count, each, sequence, offset): the pieces
    of that length with ranks first .. first + count - 1 go ``each`` to a
    sequence, from number ``sequence`` on, from place ``offset`` on.
    """
    slots, sequences = [], 0
    rooms: list[int] = []  # free places of open sequences, ascending
    groups: dict[int, list[tuple[int, int]]] = {}  # free places -> (first sequence, how many)

    def put_back(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in groups:
                groups[room] = []
                bisect.insort(rooms, room)
            groups[room].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = groups[room].pop()
                if not groups[room]:
                    del groups[room]
                    rooms.pop(at)
            else:
                room, first = capacity, sequences
                many = -(-left // (capacity // length))
                sequences += many
            each = room // length
            whole, rest = divmod(min(left, many * each), each)
            if whole:
                slots.append((length, rank, whole * each, each, first, capacity - room))
                put_back(room - each * length, first, whole)
            if rest:
                slots.append((length, rank + whole * each, rest, rest, first + whole, capacity - room))
                put_back(room - rest * length, first + whole, 1)
            used = whole + bool(rest)
            put_back(room, first + used, many - used)
            rank, left = rank + whole * each + rest, left - whole * each - rest
    return slots


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each is placed.

    Sequences are filled from offset 0 without gaps, to at most ``capacity``
    tokens.  Only the histogram (at most ``capacity`` rows) reaches the driver
    and only the plan (a few slots for each length) is broadcast.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    schema = "length long, first long, many long, each long, sequence long, place long"
    slots = spark.createDataFrame(plan_slots(counts, capacity), schema)
    # Ranks within a length, numbered in salted groups so that a common length spreads over many tasks.
    salts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("skipped"))
    )
    own = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        salted.withColumn("own", F.row_number().over(own))
        .join(offsets, ["length", "salt"])
        .withColumn("rank", F.col("skipped") + F.col("own") - 1)
    )
    nth = F.col("rank") - F.col("first")
    slot = F.broadcast(slots.withColumnRenamed("length", "slot_length"))
    inside = (F.col("length") == F.col("slot_length")) & (nth >= 0) & (nth < F.col("many"))
    return ranked.join(slot, inside).select(
        *pieces.columns,
        (F.col("sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("place") + nth % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Documents tokenised, cut where too long and packed into few sequences.

    ``docs`` needs ``doc_id`` and ``text``; rows that repeat a doc_id are packed
    as documents of their own.  See :func:`token_pieces` and :func:`pack` for
    the columns.  Concatenating the ``ids`` of a sequence by ``offset`` gives
    the training example.
    """
    return pack(stored(token_pieces(docs, tokenizer_file, capacity, with_ids), "token-pieces"), capacity)
