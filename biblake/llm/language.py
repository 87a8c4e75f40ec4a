"""Identify languages with one unigram model per language over a fixed vocabulary of pieces.

A text's likelihood under a language is summed over all segmentations with the forward algorithm,
so no language is scored on a segmentation biased towards another. Piece probabilities are fitted
by expectation maximization (EM) on the same marginal likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    count,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)

from biblake.llm.corpus import text_bytes, unpack_document
from biblake.llm.kernels.arrays import parent_indices
from biblake.llm.kernels.batches import column_to_numpy, chunk_texts
from biblake.llm.kernels.lattice import build_lattices
from biblake.llm.vocabulary import UNIT_DEDUP_CHUNK_BYTES, Vocabulary
from biblake.operators.pairs import repartition_for_compute
from biblake.operators.windows import top_n_per_group
from biblake.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Caps the size of the model, which has one value per piece and language and is sent to every task.
MAX_LANGUAGES = 300

# Pseudocount added to every piece's expected count to avoid zero probabilities.
_SMOOTHING = 0.1

# Prior odds that a text is in an unknown language, modelled as a uniform distribution over pieces.
_UNKNOWN_LANGUAGE_ODDS = 1e-3

_HAS_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Language log priors, and the log probability of each piece (row) per language (column)."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    vocabulary: Vocabulary,
    texts_per_language: int = 900,
    passes: int = 3,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Priors are estimated from all valid rows. Piece probabilities are fitted on at most
    ``texts_per_language`` distinct, untruncated texts per language, sampled by hash. Returns an
    empty model if there are no valid rows.
    """
    valid_df = labelled_df.select("lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(_HAS_LETTER)
    )
    distinct_count = approx_count_distinct(xxhash64("text"))
    language_stats = (
        valid_df.groupBy("lang")
        .agg(count("*"), distinct_count)
        .sort("lang")
        .take(MAX_LANGUAGES + 1)
    )
    row_counts = {lang: num_rows for lang, num_rows, _ in language_stats}
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    counts = np.zeros((len(vocabulary.scores), len(row_counts)))
    if not row_counts:
        return LanguageModel(vocabulary, [], np.empty(0), counts)

    with scratch_scope(labelled_df.sparkSession):
        sample_df = _sample_per_language(
            valid_df,
            {lang: num_texts for lang, _, num_texts in language_stats},
            texts_per_language,
        )
        unit_counts_df = materialize(
            _unit_counts(sample_df, list(row_counts), vocabulary)
        )
        for _ in range(passes):
            e_step = partial(
                _expected_counts,
                vocabulary,
                _counts_to_log_probabilities(counts + _SMOOTHING),
            )
            expected_counts_df = unit_counts_df.mapInArrow(
                e_step, "piece long, language long, n double"
            )
            totals_table = (
                expected_counts_df.groupBy("piece", "language").sum("n").toArrow()
            )
            piece_ids, language_ids, totals = (
                column.to_numpy() for column in totals_table.columns
            )
            counts = np.zeros_like(counts)
            counts[piece_ids, language_ids] = totals
    log_priors = _counts_to_log_probabilities(np.array(list(row_counts.values())))
    return LanguageModel(
        vocabulary,
        list(row_counts),
        log_priors,
        _counts_to_log_probabilities(counts + _SMOOTHING),
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, its posterior probability given the whole text.

    The score is near 0 if no language fits the text better than a uniform distribution over pieces.
    Null texts and texts without letters get ``und`` and 0, as does every text if the model is
    empty. Ties are broken by language name, ascending. Rows are processed independently with no
    shuffle, other columns pass through, and empty input gives an empty result.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        # Each distinct unit needs one score per language, so use smaller chunks for more languages.
        chunks = chunk_texts(
            texts, UNIT_DEDUP_CHUNK_BYTES // (1 + len(model.languages) // 16)
        )
        log_joint = np.concatenate(
            [_log_likelihoods(model, texts[rows]) for rows in chunks]
        )
        log_joint += np.append(model.log_priors, np.log(_UNKNOWN_LANGUAGE_ODDS))
        best_language = pa.array(model.languages).take(log_joint[:, :-1].argmax(axis=1))
        score = np.exp(
            log_joint[:, :-1].max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
        )
        return pc.make_struct(best_language, score, field_names=["language", "score"])

    prediction = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    if model.languages:
        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        predict_udf = arrow_udf(
            predict_batch, "language string, score double"
        ).asNondeterministic()
        prediction = when(
            col("text").rlike(_HAS_LETTER), predict_udf(text_bytes())
        ).otherwise(prediction)
    predictions_df = docs_df.select(struct("*").alias("doc"), prediction.alias("guess"))
    return unpack_document(
        predictions_df, lang_pred=col("guess.language"), score=col("guess.score")
    )


def _sample_per_language(
    valid_df: DataFrame, distinct_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` texts per language, taking those with the smallest hashes.

    A hash threshold at scan time keeps about twice that many, so only those are shuffled and ranked.
    """
    fractions = [2 * sample_size / num_texts for num_texts in distinct_counts.values()]
    threshold = map_from_arrays(lit(list(distinct_counts)), lit(fractions))[col("lang")]
    candidates_df = valid_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    candidates_df = materialize(candidates_df.where(col("draw") < threshold).distinct())
    sample_keys_df = top_n_per_group(
        candidates_df.drop("text"), ["lang"], ["draw"], sample_size, "rank"
    )
    return candidates_df.join(sample_keys_df, ["lang", "draw"], "semi")


def _unit_counts(
    sample_df: DataFrame, languages: list[str], vocabulary: Vocabulary
) -> DataFrame:
    """Count the occurrences of each ``unit`` per ``language`` (an index into ``languages``)."""
    language_id = array_position(lit(languages), col("lang")) - 1
    texts_df = repartition_for_compute(
        sample_df.select(language_id.alias("language"), text_bytes().alias("text")),
        "text",
    )
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_units, vocabulary), "language long, unit binary, n long"
    )
    return (
        repartition_for_compute(partial_counts_df, "unit")
        .groupBy("language", "unit")
        .agg(F.sum("n").alias("n"))
    )


def _counts_to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0))


def _log_likelihoods(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return the log-likelihood of each text (row) under each language (column).

    An extra last column represents an unknown language. Each distinct unit is scored once.
    """
    units, unit_offsets = model.vocabulary.units(texts)
    uniform_scores = np.full(
        len(model.log_probabilities), -np.log(len(model.log_probabilities))
    )
    piece_scores = np.column_stack([model.log_probabilities, uniform_scores])
    unit_scores = np.empty((piece_scores.shape[1], len(units.dictionary)))
    for rows, lattice in build_lattices(
        model.vocabulary, units.dictionary, len(unit_scores)
    ):
        unit_scores[:, rows] = lattice.log_likelihoods(piece_scores).T
    text_indices = parent_indices(np.diff(unit_offsets))
    unit_ids = units.indices.to_numpy()
    totals = [
        np.bincount(text_indices, scores[unit_ids], len(texts))
        for scores in unit_scores
    ]
    return np.array(totals, float).T


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language_id in batch["language"].unique():
            yield language_id.as_py(), batch.filter(
                pc.equal(batch["language"], language_id)
            )


def _count_units(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for language_id, batch in _split_by_language(batches):
        for rows in chunk_texts(batch["text"], UNIT_DEDUP_CHUNK_BYTES):
            units, _ = vocabulary.units(batch["text"][rows])
            counts = np.bincount(units.indices.to_numpy())
            yield pa.record_batch(
                {
                    "language": np.full(len(counts), language_id),
                    "unit": units.dictionary,
                    "n": counts,
                }
            )


def _expected_counts(
    vocabulary: Vocabulary,
    log_probabilities: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(log_probabilities)
    for language_id, batch in _split_by_language(batches):
        scores = log_probabilities[:, language_id].copy()
        weights = column_to_numpy(batch, "n")
        for rows, lattice in build_lattices(vocabulary, batch["unit"]):
            counts[:, language_id] += lattice.expected_counts(scores, weights[rows])
    piece_ids, language_id = np.nonzero(counts)
    yield pa.record_batch(
        {
            "piece": piece_ids,
            "language": language_id,
            "n": counts[piece_ids, language_id],
        }
    )
