"""Resample a corpus to target mixture weights, given probabilistic domain assignments.

Each document gets a sampling rate, its expected number of copies. A domain's expected token count
is the sum of rate * tokens * posterior, and a source's is the sum of rate * tokens over its
documents. Projected gradient descent fits the rates to the target totals by least squares.

Each step updates a rate by the dot product of the document's posteriors with a per-domain vector,
plus a per-source scalar. The scalars are stored in a DataFrame with one row per source, so the
number of sources is unbounded. Tasks replay the step history to compute the current rates, which
avoids rewriting the documents on each iteration.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from duebook.llm.domains import DomainModel
from duebook.plans.lineage import Materializer, materialize, scratch_tables

log = logging.getLogger(__name__)

MAX_STEPS = 100
# With both domain and source terms the curvature is at most 2, so any step size below 1 reduces
# the loss.
_STEP_SIZE = 2 / 3
# Converged when no domain's or source's mean rate changes by more than this fraction of the
# initial rate.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class MixTargets:
    """Target size and weights of the data mixture.

    The mix contains `token_share` of the corpus's tokens, with sampling rates capped at `max_rate`.
    `domains` and `sources` map names to weights; omitted names get zero weight. If a mapping is
    None, the current shares are raised to the power `flattening`: 0 makes them uniform and 1 leaves
    them unchanged. Each source has its own target, and null is treated as a separate source.

    Setting `token_share` to None selects the largest mix the corpus can supply. The sources, and
    likewise the domains, may then miss their targets by a combined `shortfall` fraction of the mix.
    Without this tolerance, one tiny source would limit how much of every other source is sampled.
    """

    domains: Mapping[str, float] | None = None
    sources: Mapping[str, float] | None = None
    flattening: float = 0.5
    token_share: float | None = 1.0
    max_rate: float = 4.0
    shortfall: float = 0.02

    def __post_init__(self) -> None:
        weights = [*(self.domains or {}).values(), *(self.sources or {}).values()]
        if min([self.token_share or 0, self.max_rate, self.shortfall, *weights]) < 0:
            raise ValueError("Weights, shares and rates cannot be negative.")


@dataclass(frozen=True)
class TokenTotal:
    """Token counts for one `kind` ('domain' or 'source') and `name` (None for the null source)."""

    kind: str
    name: str | None
    available: float
    target: float
    expected: float


@dataclass(frozen=True)
class FittedMix:
    """The fitted sampling `rates` and the resulting token `totals`.

    `rates` has one row per input row: `doc_id`, `text_hash`, `source`, `n_tokens`, `posteriors`
    (a map keyed by domain), `rate`, and `copies`, which is the stochastically rounded rate.
    `total_table` has the fields of `TokenTotal`, with one row per domain and source. `converged`
    is false if the step limit was reached before convergence.
    """

    rates: DataFrame
    total_table: DataFrame
    converged: bool

    @property
    def totals(self) -> list[TokenTotal]:
        """Collect `total_table` to the driver, sorted by kind and name. Use only with few sources."""
        return [
            TokenTotal(*row)
            for row in self.total_table.orderBy("kind", "name").collect()
        ]

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the full rows of the fitted documents, each repeated `copies` times."""
        join_key = struct("doc_id", "text_hash", "source").alias("key")
        copy_counts = (
            self.rates.filter(col("copies") > 0).select(join_key, "copies").distinct()
        )
        rows = docs.select(
            struct(*_document_key_columns()).alias("key"), struct("*").alias("row")
        )
        copy_index = explode(sequence(lit(1), "copies"))
        return rows.join(copy_counts, "key").select("row", copy_index).select("row.*")


def _document_key_columns() -> list[Column]:
    source = col("source").cast("string").alias("source")
    return [col("doc_id"), xxhash64("text").alias("text_hash"), source]


def _sampling_rate(
    initial_rate: float, domain_steps: Sequence[np.ndarray], max_rate: float
) -> Column:
    """Compute each document's rate by replaying the domain and source steps, clipping after each."""
    domain_steps = np.array(domain_steps)

    def replay_steps(posteriors: pa.Array, source_steps: pa.Array) -> pa.Array:
        posterior_matrix = (
            posteriors.flatten().to_numpy().reshape(-1, domain_steps.shape[1])
        )
        source_step_matrix = (
            source_steps.flatten().to_numpy().reshape(-1, len(domain_steps))
        )
        rates = np.full(len(posteriors), initial_rate)
        for domain_step, source_step in zip(domain_steps, source_step_matrix.T):
            rates = np.clip(
                rates - ((posterior_matrix * domain_step).sum(axis=1) + source_step),
                0,
                max_rate,
            )
        return pa.array(rates, pa.float64())

    return arrow_udf(replay_steps, "double")("posteriors", "steps")


def _join_sources(documents: DataFrame, sources: DataFrame) -> DataFrame:
    return documents.join(sources, col("source").eqNullSafe(col("name")))


def _sum_by_domain(value_fn: Callable[[int], Column], n_domains: int) -> Column:
    sums = (coalesce(F.sum(value_fn(domain)), lit(0.0)) for domain in range(n_domains))
    return array(*sums).alias("by_domain")


def _token_totals(rate: Column, n_domains: int) -> list[Column]:
    """Return aggregates for expected token counts: overall (`expected`) and `by_domain`."""
    tokens = rate * col("n_tokens")
    by_domain = _sum_by_domain(
        lambda domain: tokens * col("posteriors")[domain], n_domains
    )
    return [F.sum(tokens).alias("expected"), by_domain]


def _compute_target_shares(
    weights: Mapping[str, float] | None,
    names: Sequence,
    available: np.ndarray,
    flattening: float,
) -> np.ndarray:
    raw_weights = (
        available**flattening
        if weights is None
        else [weights.get(name, 0) for name in names]
    )
    raw_weights = np.where(available > 0, raw_weights, 0.0)
    return raw_weights / (raw_weights.sum() or 1)


def _compute_source_targets(source_sizes: DataFrame, targets: MixTargets) -> DataFrame:
    """Return each source's `name`, `available` tokens and `target` share of the mix."""
    available = col("available")
    if targets.sources is None:
        weighted_sources = source_sizes.withColumn(
            "weight", available**targets.flattening
        )
    else:
        weight_rows = [
            (name, float(weight)) for name, weight in targets.sources.items()
        ]
        weights = source_sizes.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        weighted_sources = source_sizes.join(
            weights, col("source").eqNullSafe(col("name")), "left"
        )
    weight = coalesce(when(available > 0, col("weight")), lit(0.0))
    total_weight = weighted_sources.agg(F.sum(weight)).first()[0] or 1
    return weighted_sources.select(
        "name", available, (weight / total_weight).alias("target")
    )


def _compute_max_mix_tokens(groups: DataFrame, targets: MixTargets) -> float:
    """Return the largest feasible mix size given the groups' `available` tokens and `target` shares.

    Each iteration finds the undersupplied groups and solves for the size at which their combined
    deficit equals the allowed shortfall. That set shrinks every time, so a few iterations give the
    exact result.
    """
    capacity = targets.max_rate * col("available")
    share = col("target")
    mix_tokens = groups.agg(F.sum(capacity)).first()[0] or 0.0
    while True:
        undersupplied = groups.filter(share * mix_tokens > capacity)
        supplied_tokens, requested_share = undersupplied.agg(
            F.sum(capacity), F.sum(share)
        ).first()
        if (requested_share or 0) <= targets.shortfall:
            return mix_tokens
        if (
            next_mix_tokens := supplied_tokens / (requested_share - targets.shortfall)
        ) >= mix_tokens * (1 - 1e-9):
            return mix_tokens
        mix_tokens = next_mix_tokens


def _descend(
    documents: DataFrame,
    domains: Sequence[str],
    targets: MixTargets,
    max_steps: int,
    materializer: Materializer,
) -> tuple[DataFrame, DataFrame, bool]:
    """Run projected gradient descent and return (documents with `rate`, token totals, converged)."""
    spark = documents.sparkSession
    n_domains = len(domains)
    source_name = col("source").alias("name")
    domain_sums = _sum_by_domain(lambda domain: col("by_domain")[domain], n_domains)
    source_sizes = materializer(
        documents.groupBy(source_name).agg(*_token_totals(lit(1.0), n_domains))
    )
    available = np.array(source_sizes.agg(domain_sums).first()[0])
    domain_shares = _compute_target_shares(
        targets.domains, domains, available, targets.flattening
    )
    sources = _compute_source_targets(
        source_sizes.withColumnRenamed("expected", "available"), targets
    )
    token_share = targets.token_share
    total_tokens = float(available.sum())
    if token_share is None:
        domains_df = spark.createDataFrame(
            pa.table({"available": available, "target": domain_shares})
        )
        max_tokens = min(
            _compute_max_mix_tokens(groups, targets) for groups in (domains_df, sources)
        )
        token_share = max_tokens / total_tokens if total_tokens else 1.0
    domain_targets = token_share * total_tokens * domain_shares

    initial_rate = float(min(token_share, targets.max_rate))
    domain_steps = []
    converged = False
    sources = sources.withColumns(
        {
            "target": token_share * total_tokens * col("target"),
            "expected": initial_rate * col("available"),
            "steps": array().cast("array<double>"),
        }
    )
    domain_expected = initial_rate * available
    domain_scale = available.clip(1e-9)
    source_expected = col("expected")
    source_scale = greatest("available", lit(1e-9))
    source_steps = array_append(
        "steps", _STEP_SIZE * (source_expected - col("target")) / source_scale
    )
    count_unconverged = count_if(
        F.abs(source_expected - col("before"))
        > _TOLERANCE * initial_rate * source_scale
    )
    token_sums = _token_totals(col("rate"), n_domains)
    while not converged and len(domain_steps) < max(max_steps, 1):
        domain_steps.append(
            _STEP_SIZE * (domain_expected - domain_targets) / domain_scale
        )
        updated_sources = sources.select(
            "name",
            "available",
            "target",
            source_expected.alias("before"),
            source_steps.alias("steps"),
        )
        docs_with_rate = _join_sources(documents, updated_sources).select(
            *documents.columns,
            _sampling_rate(initial_rate, domain_steps, targets.max_rate).alias("rate"),
        )
        sources = materializer(
            _join_sources(
                docs_with_rate.groupBy("source").agg(*token_sums), updated_sources
            )
        )
        by_domain, n_unconverged = sources.agg(domain_sums, count_unconverged).first()
        previous_expected = domain_expected
        domain_expected = np.array(by_domain)
        domain_converged = (
            np.abs(domain_expected - previous_expected)
            <= _TOLERANCE * initial_rate * domain_scale
        )
        converged = not n_unconverged and bool(domain_converged.all())

    total_columns = {
        "name": domains,
        "available": available,
        "target": domain_targets,
        "expected": domain_expected,
    }
    domains_df = spark.createDataFrame(pa.table(total_columns))
    domain_totals = domains_df.select(lit("domain").alias("kind"), *total_columns)
    return (
        docs_with_rate,
        domain_totals.union(sources.select(lit("source"), *total_columns)),
        converged,
    )


def fit_mix(
    docs: DataFrame,
    model: DomainModel,
    n_tokens: Column,
    targets: MixTargets = MixTargets(),
    seed: int = 0,
    max_steps: int = MAX_STEPS,
) -> FittedMix:
    """Fit a sampling rate for each row of `docs`, given a token count column.

    `docs` must have a `source` column. Each squared error is normalized by the available tokens,
    and all rates start at the same value, so they stay as uniform as the targets allow. Infeasible
    targets are approximated, and `totals` shows the difference. Weights of domains or sources with
    no tokens are redistributed to the others. If the fit has not converged after `max_steps`, a
    warning is logged and the result has `converged` set to false.

    A null text or count is treated as zero tokens; the row still gets a rate. Null ids are allowed.
    Duplicate rows are each counted and get the same rate and copies. Empty input yields no rates.
    """
    if unknown_domains := set(targets.domains or ()) - set(model.domains):
        raise ValueError(
            f"The model knows no domain {', '.join(sorted(unknown_domains))}."
        )
    with scratch_tables(docs.sparkSession) as materializer:
        token_count = greatest(n_tokens.cast("long"), lit(0)).alias("n_tokens")
        documents = materializer(
            docs.select(
                *_document_key_columns(),
                token_count,
                model.posteriors().alias("posteriors"),
            )
        )
        docs_with_rate, totals, converged = _descend(
            documents, model.domains, targets, max_steps, materializer
        )
        if not converged:
            log.warning("The mixing rates were still moving after %d steps.", max_steps)
        uniform_draw = (
            shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text_hash"), 11) / 2**53
        )
        rates = docs_with_rate.withColumns(
            {
                "copies": floor(col("rate") + uniform_draw).cast("int"),
                "posteriors": map_from_arrays(lit(list(model.domains)), "posteriors"),
            }
        )
        return FittedMix(materialize(rates), materialize(totals), converged)
