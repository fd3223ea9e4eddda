"""Token counts of texts under a unigram view of a piece vocabulary.

A text is cut into pre-tokens at spaces and line feeds. Each pre-token takes
the segmentation into vocabulary pieces with the highest total score. Distinct
pre-tokens are visited as the leaves of a trie: the best score and the number
of pieces up to each prefix are computed once and shared by all pre-tokens
below it, and only the final counts are remembered.
"""

from __future__ import annotations

import functools
import itertools
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.batches import text_groups

#: A word with the space before it, a line feed, or further spaces.
PRE_TOKENS = re.compile(r" ?[^ \n]+|\n| +(?= [^ \n])| +")
SPACE = "▁"
#: Pre-tokens remembered per worker before the memory starts anew.
CACHE_WORDS = 600_000


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text, which starts as if after a space."""
    return PRE_TOKENS.findall(" " + text) if text else []


@functools.lru_cache(maxsize=2)
def processor(path: str) -> sentencepiece.SentencePieceProcessor:
    """The vocabulary of a file, kept for the life of the worker."""
    return sentencepiece.SentencePieceProcessor(model_file=path)


def piece_uses(words: Counter[str], path: str) -> np.ndarray:
    """How often each piece stands in the vocabulary's own encoding of counted pre-tokens."""
    vocabulary = processor(path)
    # encoding puts a space before a text; after a line feed, a word stands without one
    forms = [w[1:] if w[0] == " " else "\n" + w for w in words]
    pieces = vocabulary.encode(forms, num_threads=1)
    pieces = [p if w[0] == " " else p[2:] for w, p in zip(words, pieces)]
    times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(p) for p in pieces])
    flat = np.fromiter(itertools.chain.from_iterable(pieces), np.int64, len(times))
    uses = np.zeros(vocabulary.vocab_size(), np.int64)
    np.add.at(uses, flat, times)
    return uses


def piece_scores(docs: DataFrame, path: str) -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces, from how often the texts of all ``docs`` use them.

    Each distinct pre-token of a task is encoded once. One number for each
    piece of the vocabulary comes back; a piece counts as used once more than
    it was, so that none is impossible. Control pieces and single bytes have
    no score.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        uses = np.zeros(processor(path).vocab_size(), np.int64)
        for group in text_groups(batches):
            for text in group.column("text").to_pylist():
                words.update(pre_tokens(text))
            if len(words) > CACHE_WORDS:
                uses += piece_uses(words, path)
                words = Counter()
        if words:
            uses += piece_uses(words, path)
        found = uses.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(uses[found])], names=["piece", "uses"])

    rows = docs.select("text").mapInArrow(run, "piece long, uses long").groupBy("piece").agg(F.sum("uses")).collect()
    uses, vocabulary = dict(map(tuple, rows)), processor(path)
    total = math.log(sum(uses.values()) + vocabulary.vocab_size())
    return {
        vocabulary.id_to_piece(i): math.log(uses.get(i, 0) + 1) - total
        for i in range(vocabulary.vocab_size())
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))
    }


class TokenCounter:
    """Counts tokens of texts; a character without a piece costs one token for each UTF-8 byte."""

    def __init__(self, scores: dict[str, float], cache_words: int = CACHE_WORDS):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10
        self.limit = cache_words
        self.counts: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Add the counts of new pre-tokens, given in any order."""
        get = self.scores.get
        best, pieces, last = [0.0], [0], ""
        # in sorted order the trie is walked depth first; the lists hold the path to the last leaf
        for word in sorted(words):
            form = word.replace(" ", SPACE)
            shared = len(os.path.commonprefix((last, form)))
            del best[shared + 1 :], pieces[shared + 1 :]
            for end in range(shared + 1, len(form) + 1):
                size = len(form[end - 1].encode("utf-8", "surrogatepass"))
                top, count = best[end - 1] + size * self.byte_score, pieces[end - 1] + size
                for start in range(max(0, end - self.longest), end):
                    score = get(form[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, pieces[start] + 1
                best.append(top)
                pieces.append(count)
            last = form
            self.counts[word] = pieces[-1]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if len(self.counts) > self.limit:
            self.counts = {}
        split = [pre_tokens(text) for text in texts]
        self.learn(set().union(*split).difference(self.counts))
        return [sum(map(self.counts.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` under the pieces of ``vocabulary``, scored by their use in all ``docs``.

    Null and empty texts have none; repeated rows are counted each on their
    own, and an empty table gives an empty result.
    """
    scores = docs.sparkSession.sparkContext.broadcast(piece_scores(docs, vocabulary))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(scores.value)
        for group in text_groups(batches):
            counts = counter.count(group.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([group.column("doc_id"), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long")


def token_count_job(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under ``piece_bpe_32k.model`` of the folder ``TOKENIZER_DIR`` names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
