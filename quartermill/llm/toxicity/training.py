"""Learn the lexicon and grammar weights from document-level labels."""

import math
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from quartermill.functions.columns import named_struct, evaluate_once
from quartermill.llm.columns import null_to_empty
from quartermill.llm.toxicity.grammar import PRIOR_WEIGHTS, UNTARGETED
from quartermill.llm.toxicity.lexicon import STEM_LENGTHS, Lexicon
from quartermill.llm.toxicity.model import ToxicityModel
from quartermill.sources.scratch import stage

# Pseudo-count: the number of labelled examples a prior weight is worth.
_PRIOR_STRENGTH = 2.0
_SKETCH_SIZE = 3
_SHINGLE_SIZE = 5
# Baseline evidence added to every example to account for abuse the lexicon does not cover.
_UNEXPLAINED = 0.01
_WEIGHT_GRID = [step / 100 for step in range(1, 100)]
_BACKGROUND_GRID = [step / 10_000 for step in range(50)]
_ASCENT_SWEEPS = 4


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
) -> ToxicityModel:
    """Fit a model on labelled documents. ``labels`` maps ``doc_id`` to ``toxic`` (0 or 1).

    At most ``max_examples`` documents are sampled by a hash of the id. A word or stem is added to the lexicon
    if at least ``min_precision`` of its occurrences are in toxic documents, and more than chance would explain.
    Null labels are ignored, and the highest label is used when an id has several. Returns the default
    model if there are no labels.
    """
    examples = _deduplicate_examples(_build_examples(docs, labels, max_examples))
    return _fit_weights(examples, _fit_lexicon(examples, min_precision))


def _build_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    by_doc = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    sampled = (
        by_doc.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    labelled = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    examples = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return stage(examples, "examples")


def _words() -> Column:
    return evaluate_once(
        words=regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label using a bottom-k sketch of shingle hashes.

    An example is kept only if it has the lowest id for every hash in its sketch. Without deduplication, every
    rare word in a frequently copied toxic text would look like an insult.
    """
    starts = sequence(lit(1), greatest(lit(1), size("words") - _SHINGLE_SIZE + 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice("words", start, _SHINGLE_SIZE))
    )
    sketch = explode(F.slice(sort_array(hashes), 1, _SKETCH_SIZE))
    doc_hashes = examples.select("doc_id", "toxic", _words()).select(
        "doc_id", "toxic", sketch.alias("hash")
    )
    doc_hashes = doc_hashes.withColumn(
        "first_id", F.min("doc_id").over(Window.partitionBy("toxic", "hash"))
    )
    duplicate_ids = doc_hashes.where(col("doc_id") != col("first_id")).select("doc_id")
    return examples.join(
        broadcast(stage(duplicate_ids, "copies")), "doc_id", "left_anti"
    )


def _fit_lexicon(examples: DataFrame, min_precision: float) -> Lexicon:
    term_counts = stage(_count_term_usage(examples), "uses")
    totals = (
        term_counts.where(~col("is_stem"))
        .agg(F.sum("toxic"), F.sum("clean"), count("*"))
        .first()
    )
    prior = Lexicon()
    if not all(totals):
        return prior
    total_toxic, total_clean, n_words = totals

    # Correct for multiple testing: the likelihood ratio against the base rate must exceed the vocabulary size.
    toxic, clean = col("toxic"), col("clean")
    precision = toxic / (toxic + clean)
    base_rate = total_toxic / (total_toxic + total_clean)
    clean_llr = coalesce(clean * log((1 - precision) / (1 - base_rate)), lit(0.0))
    is_predictive = (precision >= min_precision) & (
        toxic * log(precision / base_rate) + clean_llr > math.log(n_words)
    )
    in_prior = ~col("is_stem") & col("entry").isin([*prior.insults, *prior.harms])
    entries = term_counts.where(is_predictive | in_prior).collect()

    insults = dict(prior.insults)
    harms = dict(prior.harms)
    for word in (entry for entry in entries if not entry.is_stem):
        weights = harms if word.entry in harms else insults
        weights[word.entry] = _smoothed_precision(word, weights.get(word.entry, 0.5))
    return Lexicon(insults, harms, _select_stems(entries, min_precision))


def _count_term_usage(examples: DataFrame) -> DataFrame:
    """Count occurrences of each word and stem in toxic and clean examples. A word counts once per example."""
    word = col("word")
    entries = [named_struct(entry=word, is_stem=lit(False))]
    for length in STEM_LENGTHS:
        stem = when(F.length(word) >= length, word.substr(1, length))
        entries.append(named_struct(entry=stem, is_stem=lit(True)))
    return (
        examples.select("toxic", _words())
        .select("toxic", explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
        .select("toxic", "clean", inline(array(*entries)))
        .dropna()
        .groupBy("entry", "is_stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _select_stems(entries: Sequence[Row], min_precision: float) -> dict[str, float]:
    """Select the stems that still meet ``min_precision`` after excluding words covered by more specific entries."""
    stems = {}
    covered_toxic = Counter()
    covered_clean = Counter()
    for row in sorted(entries, key=lambda row: (row.is_stem, -len(row.entry))):
        n_toxic, n_clean = row.toxic, row.clean
        if row.is_stem:
            n_toxic = n_toxic - covered_toxic[row.entry]
            n_clean = n_clean - covered_clean[row.entry]
            if not n_toxic or n_toxic < min_precision * (n_toxic + n_clean):
                continue
            stems[row.entry] = _smoothed_precision(row, 0.5)
        for stem in {row.entry[:length] for length in STEM_LENGTHS}:
            covered_toxic[stem] += n_toxic
            covered_clean[stem] += n_clean
    return stems


def _smoothed_precision(entry: Row, prior: float) -> float:
    return (entry.toxic + _PRIOR_STRENGTH * prior) / (
        entry.toxic + entry.clean + _PRIOR_STRENGTH
    )


def _fit_weights(examples: DataFrame, lexicon: Lexicon) -> ToxicityModel:
    """Fit the grammar weights and background rate by coordinate ascent on the log posterior."""
    matches = inline(ToxicityModel(lexicon).clauses("text"))
    clauses = examples.select(
        "doc_id", "toxic", F.length("text").alias("length"), matches
    )
    patterns = clauses.groupBy("doc_id", "toxic", "length", "pattern")
    patterns = sorted(
        patterns.agg(
            count("*").alias("clauses"), avg("probability").alias("probability")
        ).collect()
    )
    if not patterns:
        return ToxicityModel(lexicon)

    log_posterior = _build_log_posterior(patterns)
    grids = {
        **dict.fromkeys(PRIOR_WEIGHTS, _WEIGHT_GRID),
        "background": _BACKGROUND_GRID,
    }
    params = {**PRIOR_WEIGHTS, "background": 0.0}
    for name in _ASCENT_SWEEPS * list(grids):
        params[name] = max(
            grids[name], key=lambda value: log_posterior(**{**params, name: value})
        )
    background = params.pop("background")
    return ToxicityModel(lexicon, params, background)


def _build_log_posterior(patterns: Sequence[Row]) -> Callable[..., float]:
    """Build the log posterior function of the parameters from per-example clause pattern counts."""
    _, first_idx, example_idx = np.unique(
        [row.doc_id for row in patterns], return_index=True, return_inverse=True
    )
    toxic, length, counts, probability = (
        np.array([row[name] for row in patterns])
        for name in ("toxic", "length", "clauses", "probability")
    )
    toxic, length = toxic[first_idx], length[first_idx]
    has_tag = np.array(
        [[tag in row.pattern for tag in PRIOR_WEIGHTS] for row in patterns]
    )
    untargeted = np.array(
        [any(tag in row.pattern for tag in UNTARGETED) for row in patterns]
    )
    priors = np.array(list(PRIOR_WEIGHTS.values()))

    def log_posterior(background: float, **tag_weights: float) -> float:
        weights = np.array([tag_weights[tag] for tag in PRIOR_WEIGHTS])
        pattern_evidence = -counts * np.log1p(
            -probability * np.exp(has_tag @ np.log(weights / priors))
        )
        excess_evidence = np.maximum(
            np.bincount(example_idx, pattern_evidence * untargeted)
            - background * length,
            0,
        )
        evidence = (
            np.bincount(example_idx, pattern_evidence * ~untargeted)
            + excess_evidence
            + _UNEXPLAINED
        )
        log_likelihood = (
            np.log(-np.expm1(-evidence[toxic])).sum() - evidence[~toxic].sum()
        )
        log_prior = (
            priors @ np.log(weights)
            + (1 - priors) @ np.log1p(-weights)
            - background / _BACKGROUND_GRID[-1]
        )
        return log_likelihood + _PRIOR_STRENGTH * log_prior

    return log_posterior
