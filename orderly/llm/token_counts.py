"""Token counts under a unigram model, without tokenizing every word.

A unigram tokenizer splits a word into the pieces with the greatest total
log-probability. The forward pass over a word only looks back, so words with a
common prefix share its scores. The distinct words of a task form a trie; it
is walked depth first, every shared prefix is scored once, and a word's piece
count is read and stored at its last character.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from orderly.llm.tables import read_table
from orderly.llm.textbytes import WORD_PATTERN

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
MAX_WORDS = 500_000
TEXTS_AT_A_TIME = 1000
UNKNOWN_BYTE = -20.0


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a public vocabulary with log-probabilities. The file ranks
    its pieces by frequency but gives no frequencies, so they follow Zipf's
    law: the piece of rank r has a share proportional to 1 / r."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ranked = sorted(
        (i for i in range(model.get_piece_size())
         if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))),
        key=lambda i: (-model.get_score(i), i),
    )
    total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(ranked, 1)}


class WordCounter:
    """Piece counts of distinct words.

    New words are walked in sorted order, which is the trie's depth-first
    order: only the scores along the current branch are held, and a word
    starts where it leaves the one before it. Characters without a piece cost
    one token per UTF-8 byte. When more than ``max_words`` counts are stored
    they are dropped, which bounds memory and changes no count.
    """

    def __init__(self, pieces: dict[str, float], max_words: int = MAX_WORDS):
        self._pieces = pieces
        lengths: dict[str, set[int]] = {}  # by a piece's last characters, how long it can be
        for piece in pieces:
            if len(piece) > 1:
                lengths.setdefault(piece[-3:], set()).add(len(piece))
        self._lengths = {tail: sorted(found) for tail, found in lengths.items()}
        self._max_words = max_words
        self.counts: dict[str, int] = {}

    def add(self, words: set[str]) -> None:
        """Store the counts of ``words``."""
        if len(self.counts) + len(words) > self._max_words:
            self.counts = {}
        pieces, lengths = self._pieces, self._lengths
        before, scores, counts = "", [0.0], [0]
        for plain in sorted(words.difference(self.counts)):
            word = WORD_START + plain
            shared = len(commonprefix((before, word)))
            del scores[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                char = word[end - 1]
                share = pieces.get(char)
                if share is None:
                    size = len(char.encode("utf-8", "surrogatepass"))
                    best, count = scores[-1] + UNKNOWN_BYTE * size, counts[-1] + size
                else:
                    best, count = scores[-1] + share, counts[-1] + 1
                tails = (word[end - 2 : end], word[end - 3 : end]) if end > 2 else (word[:end],)
                for tail in tails:
                    for length in lengths.get(tail, ()):
                        if length > end:
                            break
                        share = pieces.get(word[end - length : end])
                        if share is not None and scores[end - length] + share > best:
                            best, count = scores[end - length] + share, counts[end - length] + 1
                scores.append(best)
                counts.append(count)
            before = word
            self.counts[plain] = counts[-1]


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document's whole text;
    0 for null and empty texts. Words are split at white space and start with
    the vocabulary's word mark."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = WordCounter(pieces)
        pattern = re.compile(WORD_PATTERN)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_A_TIME):
                part = batch.iloc[start : start + TEXTS_AT_A_TIME]
                found = [pattern.findall(text or "") for text in part["text"]]
                counter.add(set().union(*found))
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64"),
                    "n_words": [len(words) for words in found],
                    "n_tokens": [sum(map(counter.counts.__getitem__, words)) for words in found],
                })

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return count_tokens(read_table(spark, source_dir, "documents"), pieces)
