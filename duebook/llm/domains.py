"""Soft domain classification of texts, using Naive Bayes over hashed word features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, lit

from duebook.llm.training import SampleLimits, sample_labelled_documents
from duebook.llm.words import to_list_array, map_texts, split_words
from duebook.plans.keyed import union_all
from duebook.plans.lineage import scratch_tables
from duebook.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

UNKNOWN_DOMAIN = "unknown"

_HASH_BITS = 17
_SMOOTHING = 0.1
# Words are far from independent, so cap each text's effective word count. A mixed-domain text then
# gets a mixed posterior, where plain Naive Bayes would put all the mass on its dominant domain.
_EFFECTIVE_WORDS = 8


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, rows = split_words(texts).hashed(pc.utf8_lower)
    return (hashes >> (64 - _HASH_BITS)).astype(np.int32), rows


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model holding the log-likelihood of every hashed word for each of `domains`."""

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray

    def _posteriors(self, texts: pa.Array) -> pa.Array:
        features, rows = _extract_features(texts)
        scores = [
            np.bincount(rows, log_probs[features], len(texts))
            for log_probs in self.log_likelihoods
        ]
        n_words = np.maximum(np.bincount(rows, minlength=len(texts)), _EFFECTIVE_WORDS)
        logits = np.stack(scores, axis=1) * (_EFFECTIVE_WORDS / n_words)[:, None]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        return to_list_array(
            probs.ravel(), np.arange(len(texts)).repeat(len(self.domains)), len(texts)
        )

    def posteriors(self, text: Column | str = "text") -> Column:
        """Return the domain probabilities of each full text; uniform for a null or blank text."""
        return map_texts(self._posteriors, text, "array<double>")


def _collect_distinct_labels(df: DataFrame) -> set[str]:
    return {row["label"] for row in df.select("label").distinct().collect()}


def fit_domain_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DomainModel:
    """Fit a model over every domain that `labels` (`doc_id`, `label`) assigns to a document.

    Domains too rare to appear in a sample within `limits` are resampled separately. Raises
    `ValueError` if a domain has no document that fits the limits.

    If no document is labelled, the model has the single domain `UNKNOWN_DOMAIN`.
    """

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        return to_list_array(*_extract_features(texts), len(texts))

    with scratch_tables(docs.sparkSession) as materializer:
        max_labels = labels.groupBy("doc_id").agg(
            F.max(col("label").cast("string")).alias("label")
        )
        doc_labels = materializer(
            max_labels.dropna().join(docs.select("doc_id"), "doc_id", "semi")
        )
        domains = sorted(_collect_distinct_labels(doc_labels))
        if not domains:
            return DomainModel(
                (UNKNOWN_DOMAIN,), np.zeros((1, 1 << _HASH_BITS), np.float32)
            )
        samples, missing_domains = [], set(domains)
        while missing_domains:
            remaining_labels = doc_labels.filter(col("label").isin(missing_domains))
            samples.append(
                materializer(sample_labelled_documents(docs, remaining_labels, limits))
            )
            if not (sampled_domains := _collect_distinct_labels(samples[-1])):
                raise ValueError(
                    f"No document of {', '.join(sorted(missing_domains))} fits {limits}."
                )
            missing_domains -= sampled_domains
        observed = (
            union_all(samples)
            .select(
                (array_position(lit(domains), col("label")) - 1).alias("domain"),
                explode(map_texts(extract_feature_lists, "text", "array<int>")).alias(
                    "feature"
                ),
            )
            .groupBy("domain", "feature")
            .count()
            .toArrow()
        )
    counts = np.zeros((len(domains), 1 << _HASH_BITS))
    counts[observed["domain"].to_numpy(), observed["feature"].to_numpy()] = observed[
        "count"
    ].to_numpy()
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Use the same smoothing floor for all domains so that an unseen word favours none of them.
    log_likelihoods = np.log(counts / totals + _SMOOTHING / totals.mean())
    return DomainModel(tuple(domains), log_likelihoods.astype(np.float32))
