"""Document rates that bring a corpus to target shares of domains.

A document need not belong to one domain: a classifier trained on labelled rows gives each
document a probability per domain, and its tokens count for the domains in those parts.  The
rates (how often a document is to be read) minimise the squared distance between the expected
domain totals and their targets over all non-negative rates, by projected gradient steps whose
sums Spark takes over all documents.  A rate follows from the document's own probabilities and the steps taken, so
texts never move to meet their rates.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.session import scratch_path

BUCKETS = 1024


def _tokens(text_col: str) -> Column:
    """Lower-cased runs of letters and digits; none for a null or empty text."""
    return F.expr(f"regexp_extract_all(lower(coalesce(`{text_col}`, '')), '[\\\\p{{L}}\\\\p{{N}}]+', 0)")


def draw(rows: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """The ``n`` rows with the smallest hash of their id (under one id, of their text), and those equal to the last of them.

    The hashes alone say where the sample ends, so that no text but those drawn ever moves."""
    place = F.struct(F.xxhash64(F.col(id_col).cast("string")).alias("id"), F.xxhash64(text_col).alias("text"))
    last = rows.select(place.alias("place")).orderBy("place").limit(n).agg(F.max("place").alias("last")).first()["last"]
    if last is None:
        return rows.limit(0)
    return rows.where(place <= F.struct(F.lit(last["id"]).alias("id"), F.lit(last["text"]).alias("text")))


def train_domains(labelled: DataFrame, max_documents: int = 2000, id_col: str = "doc_id", text_col: str = "text", domain_col: str = "domain") -> PipelineModel | None:
    """A classifier of domains from the rows of ``labelled`` whose domain is known, None without any.  It is
    fitted on at most ``max_documents`` rows, those with the smallest hash of their id."""
    drawn = draw(labelled.where(F.col(domain_col).isNotNull()), max_documents, id_col, text_col)
    rows = drawn.select(F.xxhash64(F.col(id_col).cast("string")).alias("h"), F.col(domain_col).alias("domain"), F.col(text_col).alias("text"))
    sample = rows.orderBy("h", "text").limit(max_documents).select("domain", _tokens("text").alias("tokens")).cache()
    try:
        if sample.isEmpty():
            return None
        return Pipeline(
            stages=[
                StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
                HashingTF(inputCol="tokens", outputCol="counts", numFeatures=BUCKETS),
                Normalizer(inputCol="counts", outputCol="features"),
                LogisticRegression(maxIter=40, regParam=1e-3),
            ]
        ).fit(sample)
    finally:
        sample.unpersist()


def _staged(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``rows``, which have a column ``tokens``, with the model's ``probability``."""
    for stage in model.stages[1:]:
        rows = stage.transform(rows)
    return rows


def domain_posteriors(docs: DataFrame, model: PipelineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, posterior array<double>)`` with domains in the order of the model's labels."""
    staged = _staged(docs.select(F.col(id_col).alias("doc_id"), _tokens(text_col).alias("tokens")), model)
    return staged.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), vector_to_array("probability").alias("posterior"))


@dataclass
class Mix:
    """Rates as the gradient moves that lead to them (one number per domain each), each followed by the projection onto
    rates of ``least`` or more, starting from a rate of 1."""

    least: float = 0.0
    moves: list[np.ndarray] = field(default_factory=list)

    def rate(self, posterior: Column) -> Column:
        if not self.moves:
            return F.lit(1.0)
        steps = F.array(*(F.array(*(F.lit(float(x)) for x in m)) for m in self.moves))
        along = lambda m: F.aggregate(F.zip_with(posterior, m, lambda p, x: p * x), F.lit(0.0), lambda a, x: a + x)
        return F.aggregate(steps, F.lit(1.0), lambda r, m: F.greatest(F.lit(self.least), r + along(m)))


def wanted_shares(now: np.ndarray, domains: list[str], targets: Mapping[str, float]) -> np.ndarray:
    """Each domain's share of all tokens: domains without a target keep the share they have, and the others
    divide the rest by their targets."""
    weights = np.array([float(targets.get(d, 0.0)) for d in domains])
    if weights.min(initial=0) < 0:
        raise ValueError("target weights must not be negative")
    shares = now / now.sum()
    if weights.sum() == 0:
        return shares
    named = np.array([d in targets for d in domains])
    return np.where(named, weights / weights.sum() * shares[named].sum(), shares)


def fit_mix(table: DataFrame, domains: list[str], targets: Mapping[str, float], least: float = 0.0, tolerance: float = 1e-4, max_steps: int = 50) -> Mix:
    """The rates under which the expected shares of tokens are those of :func:`wanted_shares`, from written posteriors.

    The total is set to what the domain with the smallest share of its target already has, so that
    the mix is reached by repeating what is scarce and not by discarding what is plentiful.  ``tolerance`` is the largest miss of a
    domain, as part of the total, at which the steps end; where they end before, a warning names the miss.
    """
    mix = Mix(least)

    def totals() -> np.ndarray:
        read = F.col("n_tokens") * F.col("rate")
        row = table.withColumn("rate", mix.rate(F.col("posterior"))).agg(*(F.sum(read * F.col("posterior")[i]) for i in range(len(domains)))).first()
        return np.array([x or 0.0 for x in row])

    now = totals()
    if now.sum() == 0:
        return mix
    shares = wanted_shares(now, domains, targets)
    wanted = shares * max(n / w for n, w in zip(now, shares) if w > 0)
    scale = np.maximum(now, now.sum() * 1e-9)  # each domain's residual counts relative to its size
    step, miss = 1.0, wanted - now
    missed = lambda: np.abs(miss).max() / wanted.sum()
    for _ in range(max_steps):
        if missed() <= tolerance or step < 1e-3:
            break
        mix.moves.append(step * miss / scale)
        after = wanted - totals()
        if (after**2 / scale).sum() > (miss**2 / scale).sum():
            mix.moves.pop()
            step /= 2
        else:
            miss = after
    if missed() > tolerance:
        warnings.warn(f"a domain misses its target by {missed():.2%} of all tokens", stacklevel=2)
    return mix


def _fitted(docs: DataFrame, model: PipelineModel, targets: Mapping[str, float], least: float, tolerance: float, **columns: str) -> tuple[DataFrame, Mix]:
    path = scratch_path(docs.sparkSession, "posteriors")
    domain_posteriors(docs, model, **columns).write.parquet(path)
    table = docs.sparkSession.read.parquet(path)
    return table, fit_mix(table, model.stages[0].labels, targets, least, tolerance)


def domain_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], domain_col: str = "domain") -> DataFrame:
    """``(doc_id, n_tokens, rate)`` of every document, with domains learnt from ``labelled``.  If no row has a
    known domain there is nothing to mix, and every rate is 1."""
    model = train_domains(labelled, domain_col=domain_col)
    if model is None:
        return docs.select("doc_id", F.size(_tokens("text")).cast("bigint").alias("n_tokens"), F.lit(1.0).alias("rate"))
    table, mix = _fitted(docs, model, targets, 0.0, 1e-4)
    return table.select("doc_id", "n_tokens", mix.rate(F.col("posterior")).alias("rate"))


def repeat_to_mix(docs: DataFrame, targets: Mapping[str, float], domain_col: str = "domain", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as often as their rate says, which is at least once: its whole part, and once more for the share of
    documents (chosen by a hash of the id) that its fraction names.  Since whole documents are repeated, shares within a
    thousandth of all tokens are close enough."""
    model = train_domains(docs, id_col=id_col, text_col=text_col, domain_col=domain_col)
    if model is None:
        return docs
    _, mix = _fitted(docs, model, targets, 1.0, 1e-3, id_col=id_col, text_col=text_col)
    if not mix.moves:
        return docs
    chance = F.pmod(F.xxhash64(F.lit("mix"), F.col(id_col).cast("string")), F.lit(1 << 20)) / F.lit(1 << 20)
    rows = docs.select(F.struct("*").alias("row"), chance.alias("chance"), _tokens(text_col).alias("tokens"))  # the model adds columns
    times = F.floor(mix.rate(vector_to_array("probability")) + F.col("chance")).cast("int")
    return _staged(rows, model).select("row", F.explode(F.sequence(F.lit(1), times))).select("row.*")
