"""Count the tokens of texts under a unigram vocabulary, sharing work between words.

The probabilities of the pieces are learned from how often all texts use them.

A word's tokens are those of its likeliest split into pieces. The forward scores that find
it depend only on what stands before each character, so words with a common beginning share
them: the distinct words of a batch form a trie, each node of which is scored once, and a
word's last node holds its count. Sorted words are that trie depth first, so only the path
to the current word is kept.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import stored, table

START = "▁"
LONGEST_REMEMBERED = 64
#: Bytes of distinct words that a task counts before it hands them on.
COUNTED_BYTES = 48_000_000
#: Uses that every piece is given besides those counted.
UNUSED = 0.1


class Pieces(dict):
    """Log probabilities of pieces. Ends of pieces that are none themselves have None, so that a
    search backwards from a character knows where to stop."""

    def __init__(self, scores: dict[str, float]):
        super().__init__((piece[i:], None) for piece in scores for i in range(1, len(piece)))
        self.update(scores)
        #: What a byte of a character costs that no piece holds.
        self.byte_score = 2 * min(scores.values())


def ranked_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with first guesses of their log probabilities. The
    file lists them from frequent to rare; the guesses fall with the rank, as word
    frequencies do in natural text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    weight = sum(1 / (rank + 10) for rank in range(len(plain)))
    return {model.id_to_piece(i): -math.log((rank + 10) * weight) for rank, i in enumerate(plain)}


def best_splits(words: Iterable[str], pieces: Pieces) -> Iterator[tuple[str, int, list[int]]]:
    """Each distinct word with the number of pieces in its likeliest split, and where the last
    piece of each of its beginnings starts. Of equal splits, one with the fewest pieces. A
    character that no piece holds splits into its bytes. The list is reused for the next word."""
    best, number, came, last = [0.0], [0], [0], ""
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix((word, last)))
        del best[shared + 1 :], number[shared + 1 :], came[shared + 1 :]
        for stop in range(shared + 1, len(word) + 1):
            top, fewest, first = -math.inf, 0, stop - 1
            for start in range(stop - 1, -1, -1):
                score = pieces.get(word[start:stop], math.inf)
                if score == math.inf:
                    break
                if score is not None:
                    score += best[start]
                    if score > top or score == top and number[start] < fewest - 1:
                        top, fewest, first = score, number[start] + 1, start
            if not fewest:
                size = len(word[stop - 1].encode())
                top, fewest = best[stop - 1] + size * pieces.byte_score, number[stop - 1] + size
            best.append(top)
            number.append(fewest)
            came.append(first)
        yield word, number[-1], came
        last = word


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word stands in the texts: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = Counter(), 0
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                before = len(counts)
                counts.update(words)
                held += 150 * (len(counts) - before) + (len(text.as_py() or b"") if len(words) < 2 else 0)
                if held > COUNTED_BYTES:
                    yield rows()
                    counts.clear()
                    held = 0
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learned_pieces(docs: DataFrame, vocabulary: str, rounds: int = 1) -> dict[str, float]:
    """Log probabilities of a sentencepiece vocabulary's pieces in the texts of ``docs``.

    Each of ``rounds`` splits every distinct word by the scores so far and counts the pieces,
    as often as the word stands in the texts. Only counts by piece reach the driver."""
    words, scores = stored(word_counts(docs), "words"), ranked_pieces(vocabulary)
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(scores)

        def use(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            pieces, used = Pieces(shared.value), Counter()
            for batch in batches:
                times = dict(zip((START + w for w in batch.column(0).to_pylist()), batch.column(1).to_pylist()))
                for word, _, came in best_splits(times, pieces):
                    stop, n = len(word), times[word]
                    while stop:
                        used[word[came[stop] : stop]] += n
                        stop = came[stop]
            found = [(p, n) for p, n in used.items() if pieces.get(p) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["piece", "n"])

        used = dict(words.mapInArrow(use, "piece string, n long").groupBy("piece").agg(F.sum("n")).collect())
        total = sum(used.values()) + UNUSED * len(scores)
        scores = {piece: math.log((used.get(piece, 0) + UNUSED) / total) for piece in scores}
    return scores


def token_count(text: Column, scores: dict[str, float], most: int = 300_000) -> Column:
    """Tokens of a text column under pieces with log probabilities ``scores``; words are runs
    without ASCII white space, each with a mark at its start. A null or blank text has none.
    ``most`` bounds the words a task remembers."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, known = Pieces(scores), {}
        for texts in batches:
            out, waiting, held = [], [], 0
            for i, text in enumerate(texts.cast(pa.binary()), 1):
                waiting.append((text.as_py() or b"").split())
                held += len(waiting[-1])
                if held > 500_000 or i == len(texts):
                    new = {w for words in waiting for w in words if w not in known}
                    known.update((w[1:].encode(), n) for w, n, _ in best_splits((START + w.decode() for w in new), pieces))
                    out += [sum(map(known.__getitem__, words)) for words in waiting]
                    for w in new:
                        if len(w) > LONGEST_REMEMBERED:
                            del known[w]
                    if len(known) > most:
                        known.clear()
                    waiting, held = [], 0
            yield pa.array(out, pa.int64())

    return count(text)


def counted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document under the pieces of a public vocabulary, with
    probabilities learned from all documents."""
    docs = table(spark, data_dir, "documents")
    scores = learned_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", token_count(F.col("text"), scores).alias("n_tokens"))
