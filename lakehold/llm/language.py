"""Language identification: known words first, character n-grams for the rest.

A word seen in training scores every language by the log of its frequency there. A word that
was not seen falls back to its character n-grams, the longest first: the first length of
which any n-gram is known decides, down to single letters. A text's language is the one with
the largest sum over its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lakehold.llm.common import table

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: Longer tokens are not worth remembering; after a text that holds one, all start anew.
LONGEST_REMEMBERED = 4096
MOST_REMEMBERED = 200_000


def words_of(text: str) -> list[str]:
    """Runs of letters; numerals such as fractions are none."""
    runs = LETTERS.findall(text)
    if all(map(str.isalpha, runs)):
        return runs
    return "".join(c if c.isalpha() else " " for run in runs for c in f"{run} ").split()


def entries_of(word: str, n: int) -> list[str]:
    """The character n-grams of a word with its ends marked by spaces, or for 0 the word itself."""
    marked = f" {word} "
    return [marked[i : i + n] for i in range(len(marked) - n + 1)] if n else [word]


def entry_codes(entries: Iterable[str], n: int) -> np.ndarray:
    """64-bit codes of character n-grams, or of words if ``n`` is 0."""
    return np.array([xxh3_64_intdigest(x.encode(), n) for x in entries], np.uint64)


@dataclass
class LanguageModel:
    """Log frequencies by language of words and character n-grams: a row of ``scores`` for each
    of ``codes``, which are sorted."""

    languages: list[str]
    codes: np.ndarray
    scores: np.ndarray
    longest: int

    def score_words(self, words: list[str]) -> np.ndarray:
        """A row of scores for each word: its own, or else the mean of its longest n-grams that
        the model has; 0 for a word without any."""
        out, left = np.zeros((len(words), len(self.languages))), np.arange(len(words))
        for n in (0, *range(self.longest, 0, -1)) if len(self.codes) else ():
            entries = [entries_of(words[i], n) for i in left]
            codes = entry_codes(chain.from_iterable(entries), n)
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            has = self.codes[at] == codes
            owner = np.repeat(np.arange(len(left)), [len(x) for x in entries])[has]
            found = np.bincount(owner, minlength=len(left))
            for column, scores in enumerate(self.scores[at[has]].T):
                out[left, column] = np.bincount(owner, scores, len(left)) / np.maximum(found, 1)
            left = left[found == 0]
        return out


class Identifier(dict):
    """Predicts languages, remembering the scores of tokens: runs without white space."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((0, len(model.languages) + 1))

    def remember(self, tokens: list[bytes]) -> None:
        """Score the words of new tokens; the last column counts them."""
        words = [words_of(t.decode("utf-8", "replace").lower()) for t in tokens]
        sizes = np.array([len(x) for x in words])
        owner = np.repeat(np.arange(len(tokens)), sizes)
        scores = self.model.score_words([w for x in words for w in x])
        columns = [np.bincount(owner, x, len(tokens)) for x in scores.T]
        used = len(self)
        if used + len(tokens) > len(self.scores):
            self.scores = np.concatenate([self.scores[:used], np.zeros((used + len(tokens), self.scores.shape[1]))])
        self.scores[used : used + len(tokens)] = np.column_stack([*columns, sizes])
        self.update(zip(tokens, range(used, used + len(tokens))))

    def predict(self, text: bytes | None) -> tuple[str, float, int]:
        """The language of a text, its share of the posterior and the number of words. ``und``
        and 0 for a null text, one without a letter, or if no language was learned; ties go to
        the language that sorts first."""
        tokens = (text or b"").split()
        new = [t for t in dict.fromkeys(tokens) if t not in self]
        if new:
            self.remember(new)
        total = self.scores[np.fromiter(map(self.__getitem__, tokens), np.intp, len(tokens))].sum(axis=0)
        if len(self) > MOST_REMEMBERED or any(len(t) > LONGEST_REMEMBERED for t in new):
            self.clear()
        if not total[-1] or not self.model.languages:
            return UNDETERMINED, 0.0, int(total[-1])
        share = np.exp(total[:-1] - total[:-1].max())
        best = int(share.argmax())
        return self.model.languages[best], float(share[best] / share.sum()), int(total[-1])


def _log_frequencies(counts: np.ndarray) -> np.ndarray:
    """For each row of ``counts``, its log share in each column, add-a-half smoothed."""
    return np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(counts))).astype(np.float32)


def labelled_sample(docs: DataFrame, sample_docs: int) -> DataFrame:
    """doc_id of about the first ``sample_docs`` rows of each language, by a hash of doc_id.

    Only ids and languages are read. Ids that are surely too far back are dropped before the
    rest are ranked, so a common language is no larger a group than a rare one."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    sizes = docs.groupBy("lang").agg((F.lit(3.0 * sample_docs * (1 << 32)) / F.count("*")).alias("until"))
    near = docs.select("doc_id", "lang", place.alias("place")).join(F.broadcast(sizes), "lang").where("place <= until")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= sample_docs).select("doc_id").distinct()


def entry_counts(words: DataFrame, longest: int) -> DataFrame:
    """How often each language has each word and character n-gram of ``words`` (lang, word, count):
    lang, n, code and times. An entry that a word has twice counts twice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["word"].to_pylist()
            for n in range(longest + 1):
                found = [entries_of(w, n) for w in texts]
                owner = pa.array(np.repeat(np.arange(len(texts)), [len(x) for x in found]))
                codes = pa.array(entry_codes(chain.from_iterable(found), n).view(np.int64))
                lengths = pa.array(np.full(len(codes), n, np.int32))
                columns = [batch["lang"].take(owner), lengths, codes, batch["count"].take(owner)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "n", "code", "times"])

    entries = words.select("lang", "word", "count").mapInArrow(count, "lang string, n int, code long, times long")
    return entries.groupBy("lang", "n", "code").agg(F.sum("times").alias("times"))


def train(docs: DataFrame, sample_docs: int = 1000, longest: int = 4) -> LanguageModel:
    """Fit a model on the rows of ``docs`` (doc_id, text, lang) with a language and a text.

    The sample is bounded: ``sample_docs`` documents of each language, chosen by a hash of
    doc_id. All words of their whole texts count. The texts and words stay with the executors;
    only codes and their counts are gathered."""
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    chosen = F.broadcast(labelled_sample(labelled, sample_docs))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    counted = labelled.join(chosen, "doc_id").select("lang", words.alias("word")).groupBy("lang", "word").count()
    found = entry_counts(counted, longest).toArrow()
    languages = sorted(found["lang"].unique().to_pylist())
    lang = pc.index_in(found["lang"], pa.array(languages, pa.string())).to_numpy()
    lengths, entries, times = found["n"].to_numpy(), found["code"].to_numpy().view(np.uint64), found["times"].to_numpy()
    codes, scores = [np.empty(0, np.uint64)], [np.empty((0, len(languages)), np.float32)]
    for n in range(longest + 1):
        here = lengths == n
        known, at = np.unique(entries[here], return_inverse=True)
        counts = np.bincount(at * len(languages) + lang[here], times[here], len(known) * len(languages))
        codes.append(known)
        scores.append(_log_frequencies(counts.reshape(len(known), len(languages))))
    codes = np.concatenate(codes)
    order = np.argsort(codes)
    return LanguageModel(languages, codes[order], np.concatenate(scores)[order], longest)


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct (lang_pred, score, n_words) for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, n_words: long>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        identifier = Identifier(shared.value)
        for texts in batches:
            found = [identifier.predict(t.as_py()) for t in texts.cast(pa.binary())]
            langs, scores, words = zip(*found) if found else ((), (), ())
            columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(words, pa.int64())]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score", "n_words"])

    return identify(text)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has seen two thirds of them."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
