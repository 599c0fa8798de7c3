"""Language identification: known words first, then ever shorter character n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.fingerprints import slices, spans, text_bytes
from marquee.session import ensure_checkpoint_dir

UNKNOWN = "und"
# Bounds of the fitted model for each language: labelled texts read, and words kept.
MOST_TEXTS = 20_000
MOST_WORDS = 20_000
MOST_NGRAMS = 50_000
LONGEST_NGRAM = 4
LEAST_NGRAM_COUNT = 3
SMOOTHING = 0.5

# Words are runs of letters; beyond ASCII every byte counts as part of one.
NO_LETTER = np.ones(256, dtype=bool)
NO_LETTER[97:123] = False
NO_LETTER[128:] = False


def _lower(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(pc.utf8_lower(pc.fill_null(column, "")))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each language in a batch, with their counts."""
    for batch in slices(batches):
        data, offsets = _lower(batch.column("text"))
        words = spans(data, offsets, NO_LETTER)
        names = batch.column("lang").dictionary_encode()
        lang = names.indices.to_numpy()[words.row].astype(np.uint64)
        _, at, n = np.unique(words.code + lang * np.uint64(0x9E3779B97F4A7C15), return_index=True, return_counts=True)
        text = data.tobytes()
        yield pa.RecordBatch.from_arrays(
            [names.dictionary.take(pa.array(lang[at].astype(np.int32))),
             pa.array([text[a:b].decode("utf-8", "replace") for a, b in zip(words.start[at], words.end[at], strict=True)]),
             pa.array(n.astype(np.int64))], ["lang", "word", "n"])


def _ngrams(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-grams of each language's words with their counts, from single characters to the longest."""
    for part in parts:
        found: Counter[tuple[str, str]] = Counter()
        for lang, word, n in zip(part["lang"], part["word"], part["n"], strict=True):
            word = f" {word} "
            for i in range(len(word) - 1):
                for size in range(1, min(LONGEST_NGRAM, len(word) - i) + 1):
                    found[lang, word[i:i + size]] += n
        yield pd.DataFrame([(lang, gram, n) for (lang, gram), n in found.items()], columns=["lang", "word", "n"])


class LanguageModel:
    """Log frequencies of words and n-grams per language.

    ``words`` and ``grams`` have columns ``lang``, ``word`` and ``n``. An unseen word scores, at each
    of its places, the longest n-gram known there.
    """

    def __init__(self, words: pd.DataFrame, grams: pd.DataFrame) -> None:
        self.languages = sorted(words["lang"].unique())
        texts, self.words = self._logs(words)
        found = spans(*_lower(pa.array(texts, pa.string())), NO_LETTER)
        order = np.argsort(found.code)
        self.codes, self.code_word = found.code[order], found.row[order]
        texts, self.grams = self._logs(grams)
        self.gram_place = {gram: i for i, gram in enumerate(texts)}

    def _logs(self, counts: pd.DataFrame) -> tuple[list[str], np.ndarray]:
        """The distinct texts in order, and their smoothed log frequencies in each language."""
        texts, row = np.unique(counts["word"].to_numpy(object), return_inverse=True)
        table = np.full((len(texts), len(self.languages)), SMOOTHING)
        np.add.at(table, (row, np.searchsorted(self.languages, counts["lang"].to_numpy(object))), counts["n"].to_numpy(float))
        return texts.tolist(), np.log(table / table.sum(axis=0))

    def unseen(self, words: list[str]) -> np.ndarray:
        """Mean log frequency of the longest known n-grams of each word."""
        place, found, size = self.gram_place.get, [], []
        for word in words:
            before, word = len(found), f" {word} "
            for i in range(len(word) - 1):
                for n in range(LONGEST_NGRAM, 0, -1):
                    gram = place(word[i:i + n])
                    if gram is not None:
                        found.append(gram)
                        break
            size.append(len(found) - before)
        total = np.vstack([np.zeros(len(self.languages)), np.cumsum(self.grams[np.array(found, dtype=np.int64)], axis=0)])
        size = np.array(size, dtype=np.int64)
        ends = np.cumsum(size)
        return (total[ends] - total[ends - size]) / np.maximum(size, 1)[:, None]

    def score(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language, and the mean probability that its words give that language."""
        data, offsets = _lower(texts)
        words = spans(data, offsets, NO_LETTER)
        # Each distinct word is looked up once.
        code, place = np.unique(words.code, return_inverse=True)
        near = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        known, which = (self.codes[near] == code)[place], self.code_word[near][place]
        _, at, new = np.unique(words.code[~known], return_index=True, return_inverse=True)
        at, raw = np.flatnonzero(~known)[at], data.tobytes()
        extra = self.unseen([raw[a:b].decode("utf-8", "replace")
                             for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)])
        which[~known] = len(self.words) + new
        logs = np.vstack([self.words, extra])
        share = np.exp(logs - logs.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        size = np.diff(words.first)
        sums = np.zeros((2, len(size), len(self.languages)))
        for k, table in enumerate((logs, share)):
            for lang in range(len(self.languages)):
                total = np.append(0.0, np.cumsum(table[which, lang]))
                sums[k, :, lang] = total[words.first[1:]] - total[words.first[:-1]]
        best = sums[0].argmax(axis=1)
        score = np.clip(sums[1][np.arange(len(size)), best] / np.maximum(size, 1), 0, 1)
        names = [self.languages[i] for i in best]
        ascii_letters = np.append(0, np.cumsum((data >= 97) & (data <= 122)))
        plain = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
        for i in np.flatnonzero(~plain):  # other scripts, or no letter at all
            text = texts[i].as_py()
            if text is None or not any(c.isalpha() for c in text):
                names[i], score[i] = UNKNOWN, 0.0
        return names, score


def fit_languages(labelled: DataFrame, most_texts: int = MOST_TEXTS, most_words: int = MOST_WORDS) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of about ``most_texts`` rows of each language, chosen by a hash of the text.

    The most frequent ``most_words`` words of each language are kept, and its most frequent n-grams,
    counted in all words of the sample. Rows with a null in either column are ignored.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n_texts"))
    chosen = labelled.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("n_texts") < most_texts * 1_000_000)
    counts = chosen.mapInArrow(_count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).checkpoint()
    grams = counts.mapInPandas(_ngrams, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= LEAST_NGRAM_COUNT)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    words, grams = (table.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank").toPandas()
                    for table, most in ((counts, most_words), (grams, MOST_NGRAMS)))
    return LanguageModel(words, grams)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); its columns of these names are replaced.

    Null texts and those without a letter get ``und`` and 0, as does every text if the
    model knows no language.
    """
    docs = docs.drop("lang_pred", "score")
    if not model.languages:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, score = shared.value.score(batch.column("text"))
            yield batch.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(score))

    return docs.mapInArrow(predict, StructType([*docs.schema]).add("lang_pred", "string").add("score", "double"))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept for tests; never for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def learnable(docs: DataFrame) -> DataFrame:
    """The rows that language models may learn from."""
    return docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), 4, 2))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is kept out of the fit."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_languages(learnable(docs))
    return identify_languages(docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "text"), model) \
        .drop("text")
