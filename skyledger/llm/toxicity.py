"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Unlabelled text is toxic at the rate of the class prior, so the loss on clean text can be estimated without any
negative labels: the loss on unlabelled text minus the prior times the loss on toxic text. A flexible model can drive
that estimate below zero by overfitting; the non-negative estimator then takes a gradient ascent step instead.

The model is linear in the log-scaled counts of words and word stems. Weights are non-negative, so no amount of
harmless text can mask a toxic passage.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    Batches,
    to_list_array,
    limit_arrow_batch_size,
    split_batches,
    run_start_mask,
    words,
)
from skyledger.llm.joins import broadcast_or_bloom_join
from skyledger.sources.scratch import materialize, materialize_with_count

_STEM_LENGTHS = range(3, 9)
# Suffix that distinguishes a whole word from a stem.
_WORD_END = "$"
# A term needs this log-likelihood ratio against chance, and must close this fraction of the gap from the prior to 1.
_MIN_EVIDENCE, _MIN_GAIN = 3.0, 0.55
_STEPS, _LEARNING_RATE = 300, 0.1
# L1 penalty per unit of weight, in units of per-document loss.
_SPARSITY = 0.5


class ToxicityModel(NamedTuple):
    """A linear model with one weight per term. ``bias`` is the log-odds of a text with none of the ``terms``."""

    terms: list[str]
    weights: np.ndarray
    bias: float


class TrainingData(NamedTuple):
    """A sparse document-term matrix in COO format, with masks for the confirmed toxic and unlabelled samples."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    confirmed: np.ndarray
    unlabelled: np.ndarray


def train_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 20_000,
    max_terms: int = 2048,
) -> ToxicityModel:
    """Train a model using texts whose ``doc_id`` is in ``confirmed`` as positives and all texts as unlabelled data.

    ``prior`` is the fraction of toxic texts in the corpus. Training uses at most ``max_confirmed`` and
    ``max_unlabelled`` full texts, sampled by hash, and the ``max_terms`` terms most associated with the positives.

    Rows with a null id are not sampled, and duplicate ids are deduplicated by keeping the maximum text. If there
    are no confirmed texts, the model scores everything at the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the class prior is a share, from 0 to 1")
    prior = min(max(prior, 1e-9), 1 - 1e-9)
    limit_arrow_batch_size(documents.sparkSession)
    sample = materialize(
        _sample_training_data(documents, confirmed, max_confirmed, max_unlabelled)
    )
    terms = _select_terms(sample, prior, max_terms)
    if not terms:
        return ToxicityModel([], np.zeros(0), math.log(prior / (1 - prior)))

    def encode(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            rows, columns, values = build_term_matrix(batch["text"], terms)
            sizes = np.bincount(rows, minlength=batch.num_rows)
            encoded = batch.drop_columns("text").append_column(
                "columns", to_list_array(columns.astype(np.int32), sizes)
            )
            yield encoded.append_column(
                "values", to_list_array(values.astype(np.float32), sizes)
            )

    schema = "doc_id long, confirmed boolean, unlabelled boolean, columns array<int>, values array<float>"
    table = sample.mapInArrow(encode, schema).toArrow().sort_by("doc_id")
    entries = [
        pc.list_parent_indices(table["columns"]),
        *map(pc.list_flatten, (table["columns"], table["values"])),
    ]
    examples = TrainingData(
        *(
            column.to_numpy()
            for column in (*entries, table["confirmed"], table["unlabelled"])
        )
    )
    weights, bias = minimise_risk(examples, len(terms), prior)
    return ToxicityModel(
        [term for term, weight in zip(terms, weights) if weight],
        weights[weights > 0],
        bias,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with the ``score`` of its full ``text``, from 0 to 1. Null and empty texts score lowest."""
    return documents.select("doc_id", _score_column(documents, model).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return documents.filter(_score_column(documents, model) < threshold)


def minimise_risk(
    examples: TrainingData, num_terms: int, prior: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise the non-negative PU risk under logistic loss, using projected Adam."""
    rows, columns, values, confirmed, unlabelled = examples
    toxic_weights = prior * confirmed / confirmed.sum()
    clean_weights = unlabelled / unlabelled.sum() - toxic_weights
    l1_penalty = _SPARSITY * prior / confirmed.sum()
    prior_logit = math.log(prior / (1 - prior))
    parameters = np.append(np.zeros(num_terms), prior_logit)
    first_moment = np.zeros(num_terms + 1)
    second_moment = np.zeros(num_terms + 1)
    for step in range(1, _STEPS + 1):
        logits = (
            np.bincount(rows, values * parameters[columns], len(confirmed))
            + parameters[-1]
        )
        scores = _sigmoid(logits)
        if clean_weights @ np.logaddexp(0, logits) >= 0:
            logit_grads = clean_weights * scores - toxic_weights * (1 - scores)
        else:
            logit_grads = -clean_weights * scores
        grad = np.append(
            np.bincount(columns, values * logit_grads[rows], num_terms) + l1_penalty,
            logit_grads.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= _LEARNING_RATE * min(1, 4 * (1 - step / _STEPS)) * direction
        # Weights are non-negative, so a text with no matching terms cannot score above the prior.
        parameters[:-1], parameters[-1] = np.maximum(parameters[:-1], 0), min(
            parameters[-1], prior_logit
        )
    return parameters[:-1], float(parameters[-1])


def build_term_matrix(
    texts: pa.Array, terms: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse document-term matrix as (text indices, term indices, log-scaled counts)."""
    rows, word_ids, forms = _extract_word_terms(texts)
    flat_indices = []
    for form in forms:
        columns = (
            pc.index_in(form, pa.array(terms, pa.string()))
            .fill_null(-1)
            .to_numpy()[word_ids]
        )
        flat_indices.append(rows[columns >= 0] * len(terms) + columns[columns >= 0])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return *np.divmod(flat_indices, max(1, len(terms))), np.log2(1 + counts)


def _extract_word_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each word's row and vocabulary index, and the vocabulary's terms: whole words and stems of each length."""
    rows, tokens = words(texts)
    pieces = pc.split_pattern_regex(pc.utf8_lower(tokens.dictionary), r"[^\pL\pN\pM]+")
    non_empty = pc.binary_length(pieces.flatten()).to_numpy() > 0
    words_per_token = np.bincount(
        pc.list_parent_indices(pieces).to_numpy()[non_empty], minlength=len(pieces)
    )
    counts = words_per_token[tokens.indices.to_numpy()]
    ends = np.cumsum(words_per_token)[tokens.indices.to_numpy()]
    positions = np.arange(counts.sum()) + np.repeat(ends - np.cumsum(counts), counts)
    encoded = pieces.flatten().filter(non_empty).dictionary_encode()
    vocabulary = encoded.dictionary
    lengths = pc.utf8_length(encoded.dictionary)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(vocabulary, 0, length),
            None,
        )
        for length in _STEM_LENGTHS
    ]
    whole_words = pc.binary_join_element_wise(vocabulary, _WORD_END, "")
    return (
        np.repeat(rows, counts),
        encoded.indices.to_numpy()[positions],
        [whole_words, *stems],
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        logits = [np.zeros(0)]
        for batch in split_batches([pa.record_batch({"text": texts})]):
            rows, columns, values = build_term_matrix(batch["text"], model.terms)
            logits.append(
                np.bincount(rows, values * model.weights[columns], batch.num_rows)
                + model.bias
            )
        return pa.array(_sigmoid(np.concatenate(logits)))

    limit_arrow_batch_size(documents.sparkSession)
    return toxicity(documents["text"])


def _sample_training_data(
    documents: DataFrame, confirmed: DataFrame, max_confirmed: int, max_unlabelled: int
) -> DataFrame:
    """Sample texts. A text can be both ``confirmed`` and ``unlabelled``, as the latter represents the whole corpus."""

    def sample_ids(df: DataFrame, max_rows: int, is_confirmed: bool) -> DataFrame:
        ids = df.select(F.col("doc_id").cast("long")).dropna().distinct()
        return (
            ids.orderBy(F.xxhash64("doc_id"))
            .limit(max_rows)
            .withColumn("confirmed", F.lit(is_confirmed))
        )

    positives = confirmed.join(documents.select("doc_id"), "doc_id", "semi")
    sampled = (
        sample_ids(positives, max_confirmed, True)
        .unionByName(sample_ids(documents, max_unlabelled, False))
        .groupBy("doc_id")
    )
    sampled = sampled.agg(
        F.some("confirmed").alias("confirmed"),
        F.some(~F.col("confirmed")).alias("unlabelled"),
    )
    texts = broadcast_or_bloom_join(
        documents.select(F.col("doc_id").cast("long"), "text"),
        materialize_with_count(sampled),
        "doc_id",
    )
    return texts.groupBy("doc_id", "confirmed", "unlabelled").agg(
        F.max("text").alias("text")
    )


def _count_terms(batches: Batches) -> Batches:
    """Yield each term's document frequency in the confirmed and unlabelled texts of each batch."""
    for batch in split_batches(batches):
        rows, word_ids, forms = _extract_word_terms(batch["text"])
        for form in map(pc.dictionary_encode, forms):
            term_ids = form.indices.fill_null(-1).to_numpy()[word_ids].astype(np.int64)
            flat_indices = np.sort((term_ids * batch.num_rows + rows)[term_ids >= 0])
            term_ids, text_indices = np.divmod(
                flat_indices[run_start_mask(flat_indices)], batch.num_rows
            )
            counts = {
                name: np.bincount(
                    term_ids[batch[name].to_numpy(False)[text_indices]],
                    minlength=len(form.dictionary),
                )
                for name in ("confirmed", "unlabelled")
            }
            yield pa.record_batch({"term": form.dictionary, **counts})


def _select_terms(sample: DataFrame, prior: float, max_terms: int) -> list[str]:
    """Select the terms most significantly overrepresented in confirmed texts relative to the corpus."""
    num_confirmed, num_unlabelled = sample.agg(
        F.count_if("confirmed"), F.count_if("unlabelled")
    ).first()
    if not num_confirmed:
        return []
    counts = sample.mapInArrow(
        _count_terms, "term string, confirmed long, unlabelled long"
    ).groupBy("term")
    counts = counts.agg(
        F.sum("confirmed").alias("confirmed"), F.sum("unlabelled").alias("unlabelled")
    )
    observed = F.col("confirmed")
    expected = F.greatest("unlabelled", F.lit(1)) * (num_confirmed / num_unlabelled)
    counts = counts.filter(observed > 1).withColumn(
        "evidence", observed * F.ln(observed / expected) - observed + expected
    )
    is_informative = (F.col("evidence") >= _MIN_EVIDENCE) & (
        prior * observed / expected >= prior + _MIN_GAIN * (1 - prior)
    )
    ranked = counts.filter(is_informative).orderBy(F.desc("evidence"), "term")
    return [row.term for row in ranked.limit(max_terms).collect()]
