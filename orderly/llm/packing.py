"""Packing tokenized documents into sequences of fixed length.

Documents end with a separator token. Only documents longer than a sequence
are cut. Pieces above a third of the capacity can share a sequence with at
most one other such piece: greedy matching pairs the largest with the largest
partner that still fits. Smaller pieces then go where the least room is left.

Packing only needs lengths, so token ids are stored once and joined to their
places at the end. Pieces are dealt to groups of bounded size, each packed on
its own; what a group wastes is at most a few sequences in many thousands.
"""

from __future__ import annotations

import ctypes
import gc
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from threading import Timer

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.llm.tables import read_table
from orderly.llm.textbytes import encode as encode_text
from orderly.sources.scratch import Scratch

CAPACITY = 2048
SEPARATOR = 0
GROUP_PIECES = 100_000
CACHED_WORDS = 250_000
TOKENS_PER_BATCH = 1 << 18
IDLE_SECONDS = 1.0
ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
TOKENIZER_FILE = "word_bpe_49k.json"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Recent(dict):
    """What ``make`` returns for a key, kept while the key is in use: once
    ``limit`` keys are new or used again, those unused since the last time go."""

    def __init__(self, make: Callable, limit: int):
        self._make, self._limit, self._older = make, limit, {}

    def __missing__(self, key):
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
        self[key] = value
        return value


class WordEncoder:
    """Token ids of texts, word by word, for a tokenizer that lower-cases,
    drops white space and splits words into runs of letters, runs of signs and
    single digits, each merged from its UTF-8 bytes on its own.

    Most words are letters with signs behind them. Their runs go straight to
    the tokenizer's merges; the full tokenizer takes all other words."""

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [str(t.content).lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._merge = self._tokenizer.model.tokenize
        self._plain = re.compile(rf"([a-z{ACCENTED}]*)([!-/:-@\[-`{{-~]*)").fullmatch
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._accents = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in ACCENTED}
        self._runs = _Recent(self._encode_run, cached_words)
        self._words = _Recent(self._encode_word, cached_words)

    def _encode_run(self, run: str) -> bytes:
        if not run.isascii():
            run = run.translate(self._accents)
        return _packed([token.id for token in self._merge(run)])

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "surrogatepass")
        plain = self._plain(text.lower())
        if plain:
            letters, signs = plain.groups()
            return (self._runs[letters] if letters else b"") + (self._runs[signs] if signs else b"")
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> np.ndarray:
        data = encode_text(text)
        # Bytes are lower-cased from A to Z only, and split at spaces and the
        # controls 9 to 13 only. Special tokens keep their case.
        lowered = data.lower()
        words = (data if any(token in lowered for token in self._special) else lowered).split()
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), dtype="<u4")


class _Encoders:
    """The encoder of this worker process. It is kept for the next task, whose
    words are mostly the same, and given up when none comes soon: an idle worker
    lives on and would hold the memory that other stages need."""

    def __init__(self):
        self._kept: dict[str, WordEncoder] = {}
        self._timer: Timer | None = None

    def take(self, definition: str) -> WordEncoder:
        if self._timer:
            self._timer.cancel()
        if definition not in self._kept:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per Spark task
            self._kept = {definition: WordEncoder(definition)}
        return self._kept[definition]

    def leave(self) -> None:
        self._timer = Timer(IDLE_SECONDS, self._drop)
        self._timer.daemon = True
        self._timer.start()

    def _drop(self) -> None:
        self._kept = {}
        gc.collect()
        libc = ctypes.CDLL(None)
        if hasattr(libc, "malloc_trim"):  # glibc keeps freed memory otherwise
            libc.malloc_trim(0)


_encoders = _Encoders()


def cut_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut what exceeds the capacity.

    One row per piece: its document, number, start within the document,
    length, CRC-32 of its ids as little-endian 32-bit numbers, and the ids
    (null without ``with_ids``). A null text is an empty one, which still has
    its separator.
    """

    def table(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
        out["doc_id"] = out["doc_id"].astype("Int64")
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoders.take(definition)
        try:
            yield from cut(encoder, batches)
        finally:
            _encoders.leave()

    def cut(encoder: WordEncoder, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, tokens = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text), np.uint32(SEPARATOR)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()),
                                 part.view(np.int32) if with_ids else None))
                    tokens += len(part)
                    if with_ids and tokens >= TOKENS_PER_BATCH:
                        yield table(rows)
                        rows, tokens = [], 0
            yield table(rows)

    return docs.select("doc_id", "text").mapInPandas(run, PIECES)


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for every piece length (1 to capacity)."""
    bins = np.zeros(len(lengths), dtype=np.int64)
    offsets = np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    large = [i for i in order.tolist() if 3 * lengths[i] > capacity]
    waiting: dict[int, list[int]] = {}
    present = 0  # bit n is set while a large piece of length n waits
    for i in large:
        n = int(lengths[i])
        waiting.setdefault(n, []).append(i)
        present |= 1 << n

    def take(n: int) -> int:
        nonlocal present
        item = waiting[n].pop()
        if not waiting[n]:
            present &= ~(1 << n)
        return item

    gaps: dict[int, list[int]] = {}
    open_gaps = 0  # bit g is set while a sequence with room for g tokens exists
    count = 0

    def leave(gap: int, number: int) -> None:
        nonlocal open_gaps
        if gap:
            gaps.setdefault(gap, []).append(number)
            open_gaps |= 1 << gap

    while present:
        n = present.bit_length() - 1
        bins[take(n)] = count
        gap = capacity - n
        partner = (present & ((1 << (gap + 1)) - 1)).bit_length() - 1
        if partner > 0:
            item = take(partner)
            bins[item], offsets[item] = count, n
            gap -= partner
        leave(gap, count)
        count += 1
    for i in order[len(large) :].tolist():
        n = int(lengths[i])
        fitting = open_gaps >> n
        if fitting:
            gap = n + (fitting & -fitting).bit_length() - 1
            number = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps &= ~(1 << gap)
        else:
            gap, number = capacity, count
            count += 1
        bins[i], offsets[i] = number, capacity - gap
        leave(gap - n, number)
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (any columns, with
    a ``length`` from 1 to the capacity). Every piece is placed, repeated rows
    each for themselves; sequences are filled without gaps from offset 0."""
    groups = pieces.count() // group_pieces + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = pieces.schema.simpleString()[len("struct<") : -1]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = place(pdf["length"].to_numpy(dtype=np.int64), capacity)
        group = int(pdf["_group"].iloc[0])
        return pdf.drop(columns="_group").assign(sequence_id=bins * groups + group, offset=offsets)

    return dealt.groupBy("_group").applyInPandas(run, f"{schema}, sequence_id:bigint, offset:bigint")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True) -> DataFrame:
    """The documents' tokens in sequences: one row per piece with its sequence,
    its offset there and its token ``ids`` (no such column without
    ``with_ids``). The tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    scratch = Scratch(docs.sparkSession, "pieces")
    pieces = cut_documents(docs, definition, with_ids=with_ids)
    if not with_ids:
        return pack_pieces(scratch.save(pieces.drop("ids")))
    # Documents may be repeated, so only a key of its own tells a piece apart.
    stored = scratch.save(pieces.withColumn("_row", F.monotonically_increasing_id()))
    return pack_pieces(stored.drop("ids")).join(stored.select("_row", "ids"), "_row").drop("_row")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where all documents' tokens go in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"), with_ids=False)
