"""Toxicity scoring with a k-nearest-neighbours (k-NN) vote over labelled examples.

Toxicity depends on a few words, so cosine similarity over the full vocabulary would match on topic
instead. Features are therefore limited to words and stems associated with the label, plus one
out-of-vocabulary (OOV) term that accounts for text length. Texts are encoded as TF-IDF vectors over
these terms, and the neighbour search is exact. The examples are a bounded sample held by every
task, so documents are scanned but never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    least,
    lit,
    make_valid_utf8,
    sqrt,
    when,
)

from keyweave.llm.block_max import BlockMaxIndex, SparseRows
from keyweave.llm.logistic import fit_calibration, sigmoid
from keyweave.llm.tables import ScratchSpace, select_ids_and_texts, sample_labelled_docs
from keyweave.llm.words import (
    TokenizedTexts,
    index_in,
    letters,
    group_into_lists,
    lower_case,
    repeat_indices,
    split_words,
    text_slices,
)

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_STEM_MARK = "*"
# A term is selected if its lower confidence bound, at this z-score, still multiplies the odds of
# the toxic label by at least _TERM_MIN_ODDS_FACTOR.
_TERM_CONFIDENCE = 3.5
_TERM_MIN_ODDS_FACTOR = 3.0
# Added to every distance so that an exact match does not get all of the vote weight.
_DISTANCE_EPSILON = 0.05

_SCORES_SCHEMA = (
    "doc_id long, score double, terms array<string>,"
    " neighbours array<struct<doc_id: long, similarity: double, toxic_share: double>>"
)


@dataclass(frozen=True)
class TermSpace:
    """Vocabulary of words and stems, most predictive first. Index ``len(terms)`` is for OOV."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized TF-IDF vectors with sublinear TF (1 + log count).

        Each word maps to its most predictive matching term.
        """
        words = split_words(texts, letters)
        n_terms = len(self.idf)
        word_to_term = np.full(len(words.vocabulary), n_terms - 1)
        for forms in _iter_word_forms(words):
            word_to_term = np.minimum(
                word_to_term, index_in(forms, self.terms) % n_terms
            )
        packed_keys = words.owners() * n_terms + word_to_term[words.codes]
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        text_ids, term_ids = np.divmod(packed_keys, n_terms)
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        weights /= np.sqrt(np.bincount(text_ids, weights**2))[text_ids]
        return SparseRows(
            np.searchsorted(text_ids, np.arange(len(texts) + 1)), term_ids, weights
        )


@dataclass(frozen=True)
class ExampleIndex:
    """Search index of labelled texts. Equal vectors share one point, with the lowest ``doc_id``.

    Each array ends with a zero sentinel, which unfilled search result slots point to.
    """

    index: BlockMaxIndex
    doc_ids: np.ndarray
    n_texts: np.ndarray
    n_toxic: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """k-NN classifier over a term space, with sigmoid calibration from votes to probabilities."""

    space: TermSpace
    examples: ExampleIndex
    k: int
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and an explanation for each input row.

        The explanation lists the matched ``terms`` and the voting ``neighbours``, nearest first.
        The score depends only on the text. Texts without letters, including nulls, have no
        neighbours and get the score of a unanimous non-toxic vote. Distance ties go to examples
        with more predictive terms. Texts are never truncated, other columns are ignored, and empty
        input returns no rows.
        """
        return _sanitize_utf8(select_ids_and_texts(docs)).mapInArrow(
            self._score_batches, _SCORES_SCHEMA
        )

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        examples = self.examples
        for batch in text_slices(batches):
            vectors = self.space.vectors(batch["text"])
            point_ids, similarities = examples.index.search(vectors, self.k)
            n_texts = examples.n_texts[point_ids]
            n_toxic = examples.n_toxic[point_ids]
            votes = _weighted_knn_vote(similarities, n_texts, n_toxic, self.k)
            is_voter = _count_knn_voters(n_texts, self.k) > 0
            toxic_ratios = n_toxic[is_voter] / n_texts[is_voter]
            neighbours = pa.StructArray.from_arrays(
                [
                    examples.doc_ids[point_ids[is_voter]],
                    similarities[is_voter],
                    toxic_ratios,
                ],
                ["doc_id", "similarity", "toxic_share"],
            )
            in_vocab = vectors.terms < len(self.space.terms)
            terms = self.space.terms.take(vectors.terms[in_vocab])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": sigmoid(self.slope * votes + self.intercept),
                    "terms": group_into_lists(
                        repeat_indices(vectors.sizes)[in_vocab], terms, len(batch)
                    ),
                    "neighbours": group_into_lists(
                        np.nonzero(is_voter)[0], neighbours, len(batch)
                    ),
                }
            )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 5,
    max_examples: int = 20_000,
    max_terms: int = 2048,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_examples`` documents labelled 0 or 1.

    ``labels`` has ``doc_id`` and ``label``; null labels are ignored. Examples are deduplicated by
    text. ``max_terms`` caps the vocabulary size, and document frequencies are computed over all of
    ``docs``. The k-NN vote is calibrated on leave-one-out predictions. With only one class, every
    text scores the smoothed base rate; with no labels, every text scores 0.5.
    """
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        sample = scratch.table(
            _sanitize_utf8(sample_labelled_docs(docs, labels, max_examples))
            .groupBy("text")
            .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
        )
        space = _fit_idf(_select_toxic_terms(sample, max_terms), docs)
        points = _deduplicate_vectors(sample, space)
    terms = points["terms"].combine_chunks()
    weights = points["weights"].combine_chunks()
    offsets = np.append(0, np.cumsum(terms.value_lengths().to_numpy()))
    vectors = SparseRows(
        offsets, terms.flatten().to_numpy(), weights.flatten().to_numpy()
    )
    examples = ExampleIndex(
        BlockMaxIndex(vectors, len(space.idf)),
        *(
            np.append(points[name].to_numpy(), 0)
            for name in ("doc_id", "n_texts", "n_toxic")
        ),
    )
    return ToxicityModel(space, examples, k, *_calibrate_votes(examples, vectors, k))


def _sanitize_utf8(df: DataFrame) -> DataFrame:
    return df.withColumn("text", make_valid_utf8("text"))


def _iter_word_forms(words: TokenizedTexts) -> Iterator[pa.Array]:
    """Yield the lowercased vocabulary, then its stems of each length (null for shorter words)."""
    lowercased = lower_case(words.vocabulary)
    yield lowercased
    lengths = pc.utf8_length(lowercased)
    for length in _STEM_LENGTHS:
        long_enough = pc.if_else(pc.greater_equal(lengths, length), lowercased, None)
        stems = pc.utf8_slice_codeunits(long_enough, 0, length)
        yield pc.binary_join_element_wise(stems, _STEM_MARK, "")


def _count_word_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency, total weight and toxic weight of each word and stem."""
    for batch in text_slices(batches):
        words = split_words(batch["text"], letters)
        word_text_ids = words.owners()
        labels = batch["label"].to_numpy()
        for forms in _iter_word_forms(words):
            encoded = forms.dictionary_encode(null_encoding="encode")
            packed_keys = word_text_ids << 32 | encoded.indices.to_numpy()[words.codes]
            packed_keys, counts = np.unique(packed_keys, return_counts=True)
            (text_ids, term_ids), weights = np.divmod(packed_keys, 1 << 32), 1 + np.log(
                counts
            )
            columns = {
                "term": encoded.dictionary,
                "n_texts": np.bincount(term_ids),
                "weight": pa.array(np.bincount(term_ids, weights), pa.float64()),
                "toxic": pa.array(
                    np.bincount(term_ids, weights * labels[text_ids]), pa.float64()
                ),
            }
            yield pa.record_batch(columns).drop_null()


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> pa.Array:
    """Select terms overrepresented in toxic texts, ranked by their Wilson score lower bound.

    Repeats within a text are log-scaled. Terms that occur in only one text are excluded.
    """
    n_toxic, n_clean = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    min_odds = _TERM_MIN_ODDS_FACTOR * (n_toxic + 1) / (n_clean + 1)
    p_toxic = least(F.round(F.sum("toxic") / F.sum("weight"), 9), lit(1.0))
    z2_over_n = _TERM_CONFIDENCE**2 / F.sum("weight")
    margin = sqrt(z2_over_n * p_toxic * (1 - p_toxic) + z2_over_n**2 / 4)
    lower_bound = when(
        F.sum("n_texts") > 1, (p_toxic + z2_over_n / 2 - margin) / (1 + z2_over_n)
    )
    top_terms = (
        sample.mapInArrow(
            _count_word_forms, "term string, n_texts long, weight double, toxic double"
        )
        .groupBy("term")
        .agg(lower_bound.alias("least_share"))
        .filter(col("least_share") >= min_odds / (1 + min_odds))
        .orderBy(desc("least_share"), "term")
        .limit(max_terms)
    )
    return top_terms.toArrow()["term"].combine_chunks()


def _fit_idf(terms: pa.Array, docs: DataFrame) -> TermSpace:
    unweighted = TermSpace(terms, np.ones(len(terms) + 1))
    doc_frequencies = (
        _sanitize_utf8(select_ids_and_texts(docs))
        .mapInArrow(partial(_count_terms, unweighted), "term long, n_texts long")
        .groupBy("term")
        .agg(F.sum("n_texts"))
    )
    counts = np.zeros(len(terms) + 2)
    for term_id, n_texts in doc_frequencies.collect():
        counts[term_id] = n_texts
    return TermSpace(terms, 1 + np.log((1 + counts[-1]) / (1 + counts[:-1])))


def _count_terms(
    space: TermSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequency per term, with its document count as the last row."""
    counts = np.zeros(len(space.idf) + 1, np.int64)
    for batch in text_slices(batches):
        counts += np.bincount(space.vectors(batch["text"]).terms, minlength=len(counts))
        counts[-1] += len(batch)
    yield pa.record_batch({"term": np.arange(len(counts)), "n_texts": counts})


def _deduplicate_vectors(sample: DataFrame, space: TermSpace) -> pa.Table:
    """Return distinct vectors with counts, sorted so those with the same terms are adjacent."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            vectors = space.vectors(batch["text"])
            text_ids = repeat_indices(vectors.sizes)
            yield (
                batch.select(["doc_id", "label"])
                .append_column(
                    "terms", group_into_lists(text_ids, vectors.terms, len(batch))
                )
                .append_column(
                    "weights", group_into_lists(text_ids, vectors.weights, len(batch))
                )
            )

    schema = "doc_id long, label int, terms array<long>, weights array<double>"
    return (
        sample.mapInArrow(vectorize, schema)
        .groupBy("terms", "weights")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_texts"),
            F.sum("label").alias("n_toxic"),
        )
        .orderBy("terms", "weights")
        .toArrow()
    )


def _count_knn_voters(n_texts: np.ndarray, k: int) -> np.ndarray:
    """Count how many of each retrieved point's texts are among the ``k`` nearest."""
    return np.clip(k - np.cumsum(n_texts, axis=1) + n_texts, 0, n_texts)


def _weighted_knn_vote(
    similarities: np.ndarray, n_texts: np.ndarray, n_toxic: np.ndarray, k: int
) -> np.ndarray:
    """Return the toxic fraction of the ``k`` nearest texts, weighted by inverse cosine distance."""
    weights = _count_knn_voters(n_texts, k) / (1 - similarities + _DISTANCE_EPSILON)
    toxic_weights = weights * n_toxic / np.maximum(n_texts, 1)
    return toxic_weights.sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-12)


def _calibrate_votes(
    examples: ExampleIndex, vectors: SparseRows, k: int
) -> tuple[float, float]:
    point_ids, similarities = examples.index.search(vectors, k + 1)
    is_self = point_ids == np.arange(len(vectors))[:, None]
    n_texts = examples.n_texts[point_ids]
    n_toxic = examples.n_toxic[point_ids]
    clean, toxic = (
        np.repeat(
            _weighted_knn_vote(
                similarities, n_texts - is_self, n_toxic - label * is_self, k
            ),
            counts[:-1],
        )
        for label, counts in enumerate(
            [examples.n_texts - examples.n_toxic, examples.n_toxic]
        )
    )
    return fit_calibration(
        np.append(clean, toxic), np.repeat([0, 1], [len(clean), len(toxic)])
    )
