"""Language identification using word frequencies, with character n-gram back-off for unknown words.

This follows the word-based back-off of Jauhiainen, Lindén and Jauhiainen (2016). A word in any
language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word
gets the mean score of its known n-grams, at the longest length with a match. The language with the
highest total score is predicted. The model is trained on a bounded sample and shipped to every
task, so documents are scanned but never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    floor,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    sequence,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from keyweave.llm.tables import ScratchSpace, select_ids_and_texts
from keyweave.llm.words import (
    code_points,
    hash_strings,
    index_in,
    letters,
    lower_case,
    repeat_indices,
    concat_ranges,
    split_words,
    text_bytes,
    text_slices,
    window_hashes,
)

UNDETERMINED = "und"

# More distinct values than there are living languages means the column is not a language label.
_MAX_LANGUAGES = 10_000
# Smoothing: a term unseen in a language is this many times rarer than a single occurrence in the
# largest language.
_UNSEEN_FACTOR = 4.0


@dataclass(frozen=True)
class FrequencyTable:
    """Sparse table of each hashed term's log-frequency gain over an unseen term, by language.

    The entries for ``hashes[i]`` are stored at ``bounds[i]:bounds[i + 1]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def add_means(
        self, scores: np.ndarray, row_ids: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Add each row's mean gain over known terms to ``scores``; return a mask of matched rows."""
        positions = np.searchsorted(self.hashes, hashes)
        is_known = positions < len(self.hashes)
        is_known[is_known] = self.hashes[positions[is_known]] == hashes[is_known]
        row_ids = row_ids[is_known]
        positions = positions[is_known]
        n_known = np.bincount(row_ids, minlength=len(scores))
        sizes = self.bounds[positions + 1] - self.bounds[positions]
        entries = concat_ranges(self.bounds[positions], sizes)
        row_ids = np.repeat(row_ids, sizes)
        flat_indices = row_ids * scores.shape[1] + self.languages[entries]
        np.add.at(
            scores.ravel(),
            flat_indices,
            (self.gains[entries] / n_known[row_ids]).astype(np.float32),
        )
        return n_known > 0


@dataclass(frozen=True)
class LanguageModel:
    """Per-language frequency tables for words and for each n-gram length, starting at 1."""

    languages: list[str]
    words: FrequencyTable
    grams: list[FrequencyTable]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and a confidence ``score`` in [0, 1] for each input row.

        Words are lowercased runs of letters and combining marks. Null texts and texts without
        letters get ``und`` with score 0, as do all texts if the model has no languages. Ties are
        broken by language name, ascending. Texts are never truncated, other columns are ignored,
        and empty input returns no rows.
        """
        texts = select_ids_and_texts(docs).withColumn("text", make_valid_utf8("text"))
        return texts.mapInArrow(
            self._predict, "doc_id long, lang_pred string, score double"
        )

    def score_words(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per lowercase word and one column per language."""
        scores = np.zeros((len(words), max(1, len(self.languages))), np.float32)
        pending = np.arange(len(words))
        pending = pending[~self.words.add_means(scores, pending, hash_strings(words))]
        for length in range(len(self.grams), 0, -1):
            padded = pc.binary_join_element_wise(" ", words.take(pending), " ", "")
            word_indices, hashes = _hash_ngrams(padded, length)
            is_scored = self.grams[length - 1].add_means(
                scores, pending[word_indices], hashes
            )
            pending = pending[~is_scored[pending]]
        return scores

    def _predict(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*self.languages, UNDETERMINED])
        for batch in text_slices(batches):
            words = split_words(batch["text"], letters)
            vocabulary, row_ids = lower_case(words.vocabulary), words.owners()

            def sum_by_text(values: np.ndarray) -> np.ndarray:
                return np.bincount(row_ids, values[words.codes], len(batch))

            totals = np.column_stack(
                [sum_by_text(scores) for scores in self.score_words(vocabulary).T]
            )
            has_letter = pc.match_substring_regex(vocabulary, r"\PM").to_numpy(
                zero_copy_only=False
            )
            has_prediction = (sum_by_text(has_letter) > 0) & bool(self.languages)
            # Words in a text are highly correlated, so scale by the square root of the word count.
            margins = (totals.T - totals.max(axis=1)) / np.sqrt(
                np.maximum(words.counts, 1)
            )
            predicted_ids = np.where(
                has_prediction, totals.argmax(axis=1), len(self.languages)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(predicted_ids),
                    "score": has_prediction / np.exp(margins).sum(axis=0),
                }
            )


def fit_languages(
    docs: DataFrame, max_gram_length: int = 5, max_sample_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a language identification model on the rows of ``docs`` with a non-null ``lang``.

    Whole texts are sampled by hash, up to an equal share of ``max_sample_bytes`` per language. Each
    language's first hash bucket is always included, regardless of size. No words or n-grams are
    pruned from the sample, and duplicate rows are counted each time they occur.
    """
    labelled = select_ids_and_texts(docs, "lang").filter(
        col("lang").isNotNull() & (col("text") != "")
    )
    with ScratchSpace(docs.sparkSession, "languages") as scratch:
        languages, sample = _sample_by_language(labelled, max_sample_bytes, scratch)
        word_counts = scratch.table(
            sample.select("lang", make_valid_utf8("text").alias("text"))
            .mapInArrow(_count_words, "lang string, string string, count long")
            .groupBy("lang", "string")
            .agg(F.sum("count").alias("count"))
        )
        ngram_counts = _count_ngrams(word_counts, max_gram_length).toArrow()
        word_counts = word_counts.toArrow()
    ngram_tables = []
    for length in range(1, max_gram_length + 1):
        counts = ngram_counts.filter(pc.field("length") == length)
        _, hashes = _hash_ngrams(counts["string"].combine_chunks(), length)
        ngram_tables.append(_build_frequency_table(hashes, counts, languages))
    word_table = _build_frequency_table(
        hash_strings(word_counts["string"].combine_chunks()), word_counts, languages
    )
    return LanguageModel(languages, word_table, ngram_tables)


def _sample_by_language(
    labelled: DataFrame, max_bytes: int, scratch: ScratchSpace
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a stratified sample of the texts with the lowest hashes."""
    # Log-scale hash buckets: a few hundred are enough for a corpus of any size.
    bucket = floor(16 * log2(shiftrightunsigned(xxhash64("doc_id", "text"), 1) + 1.0))
    size = F.sum(octet_length("text")).alias("size")
    bucket_sizes = scratch.table(
        labelled.groupBy("lang", bucket.alias("step")).agg(size)
    )
    lang_rows = bucket_sizes.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    if len(lang_rows) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    cumulative_bytes = F.sum("size").over(Window.partitionBy("lang").orderBy("step"))
    cutoffs = (
        bucket_sizes.withColumn("so_far", cumulative_bytes)
        .filter(
            (col("so_far") * len(lang_rows) <= max_bytes)
            | (col("so_far") == col("size"))
        )
        .groupBy("lang")
        .agg(F.max("step").alias("last_step"))
    )
    sample = labelled.join(broadcast(cutoffs), "lang").filter(
        bucket <= col("last_step")
    )
    return sorted(row.lang for row in lang_rows), sample


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch["text"], letters)
        languages = batch["lang"].dictionary_encode()
        language_ids = languages.indices.to_numpy().astype(np.int64)[words.owners()]
        packed_keys, counts = np.unique(
            language_ids << 32 | words.codes, return_counts=True
        )
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(packed_keys >> 32),
                "string": lower_case(words.vocabulary).take(packed_keys & 0xFFFFFFFF),
                "count": counts,
            }
        )


def _count_ngrams(word_counts: DataFrame, max_length: int) -> DataFrame:
    """Count character n-grams per language, padding each word with a space on both sides."""
    padded = word_counts.select(
        "lang", "count", concat(lit(" "), "string", lit(" ")).alias("word")
    )
    word_length = F.length("word")
    ngram_length = col("length")
    return (
        padded.withColumn("length", explode(sequence(lit(1), lit(max_length))))
        .filter(ngram_length <= word_length)
        .withColumn("start", explode(sequence(lit(1), word_length - ngram_length + 1)))
        .groupBy("lang", "length", substring("word", "start", "length").alias("string"))
        .agg(F.sum("count").alias("count"))
    )


def _hash_ngrams(strings: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source string index and the hash of every n-gram of the given length."""
    sizes = pc.utf8_length(strings).to_numpy().astype(np.int64)
    characters = code_points(text_bytes(strings)[0].tobytes().decode()).astype(
        np.uint64
    )
    counts = np.maximum(sizes - length + 1, 0)
    starts = concat_ranges(np.cumsum(sizes) - sizes, counts)
    return repeat_indices(counts), window_hashes(characters, length)[starts]


def _build_frequency_table(
    hashes: np.ndarray, counts: pa.Table, languages: list[str]
) -> FrequencyTable:
    language_ids = index_in(
        counts["lang"].combine_chunks(), pa.array(languages, pa.string())
    )
    occurrences = counts["count"].to_numpy()
    totals = np.bincount(language_ids, occurrences)
    gains = np.log(
        occurrences / totals[language_ids] * totals.max(initial=1) * _UNSEEN_FACTOR
    )
    order = np.lexsort((language_ids, hashes))
    unique_hashes, starts = np.unique(hashes[order], return_index=True)
    return FrequencyTable(
        unique_hashes, np.append(starts, len(order)), language_ids[order], gains[order]
    )
