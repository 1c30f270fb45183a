"""Mix documents of several domains to target weights.

A document need not belong to one domain only. A naive Bayes classifier, fitted on
a labelled table, gives each document a posterior over the domains, and its tokens
count towards all of them by that share. Each document gets a rate: how often it
occurs in the mixture, on average. The rates are fitted by projected gradient descent
on the squared distance between the domains' expected token totals and their targets,
starting from one.

The gradient of a document's rate is linear in its posteriors. The steps therefore add
up to one slope per domain, and rates are projected onto those allowed (no less than the
least rate) wherever they are used, instead of being stored after each step. A step
needs one sum per domain over all documents. Documents of equal posterior get equal
rates. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.llm.grams import stored
from lexrec.sources.tables import table_path

#: A text speaks for its domain like this many independent words at most.
_EVIDENCE = 10
#: The share of documents whose recorded domain is taken to be wrong.
_DOUBT = 0.01
#: Steps at most, steps without getting nearer, and the share of a domain's tokens by which totals may miss their targets.
_STEPS, _STALLED, _CLOSE = 300, 20, 0.01


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != "")


def domain_words(
    labelled: DataFrame, rows: dict[str, int], domains: list[str], id_col: str, text_col: str, domain_col: str,
    vocabulary: int = 2000, max_rows: int = 10_000,
) -> DataFrame:
    """``word, odds``: the log probability of telling words in each domain, less its mean over the domains.

    A word is telling if the texts that use it are spread over the domains more unevenly than
    chance would have it; of more than ``vocabulary`` such words the most telling are used.
    Counts texts among about ``max_rows`` rows, drawn by a hash of their ids: as many of each
    domain where there are enough. ``rows`` tells how many there are. The fewer texts a
    domain has, the more it is taken to use words as all domains do.
    """
    quota = max_rows / len(domains)
    share = F.coalesce(*[F.when(F.col(domain_col) == d, min(1.0, quota / max(rows.get(d, 0), 1))) for d in domains])
    drawn = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20)
    names = [f"n{i}" for i in range(len(domains))]
    counts = stored(
        labelled.where(drawn)
        .select(F.explode(F.array_distinct(_words(F.col(text_col)))).alias("word"), F.col(domain_col).alias("domain"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("all"), *[F.count(F.when(F.col("domain") == d, 1)).alias(n) for n, d in zip(names, domains)]),
        "word-counts",
    )
    different, total, *sizes = (x or 0 for x in counts.agg(F.count("word"), F.sum("all"), *[F.sum(n) for n in names]).first())
    # Twice the log likelihood ratio. By chance it follows a chi-squared distribution, and
    # exceeds this bound for one in twenty vocabularies of this size.
    uneven = [F.when(F.col(n) > 0, 2 * F.col(n) * F.log(F.col(n) * total / (F.col("all") * size))) for n, size in zip(names, sizes) if size]
    telling = reduce(Column.__add__, [F.coalesce(u, F.lit(0.0)) for u in uneven], F.lit(0.0))
    free, rare = len(domains) - 1, math.log(20 * max(different, 1))
    chosen = counts.withColumn("telling", telling).where(F.col("telling") > free + 2 * math.sqrt(free * rare) + 2 * rare)
    usual = vocabulary * F.col("all") / max(total, 1)
    logs = [F.log((F.col(n) + usual) / (size + vocabulary)) for n, size in zip(names, sizes)]
    logged = chosen.orderBy(F.desc("telling"), "word").limit(vocabulary).select("word", F.array(*logs).alias("logs"))
    mean = F.aggregate("logs", F.lit(0.0), lambda a, x: a + x) / len(domains)
    return logged.select("word", mean.alias("mean"), "logs").select(
        "word", F.transform("logs", lambda x: x - F.col("mean")).alias("odds")
    )


def _key(id_col: str, text_col: str, domain_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.coalesce(text_col, F.lit("")), F.coalesce(domain_col, F.lit("")))


def domain_scores(
    docs: DataFrame, words: DataFrame, domains: list[str], id_col: str, text_col: str, domain_col: str
) -> DataFrame:
    """``key, domain, tokens, scores`` of every distinct document: what its words say for each domain, as log odds.

    ``domain`` is the recorded one, or null if it is not in ``domains``. Equal rows count together.
    """
    texts = docs.select(
        _key(id_col, text_col, domain_col).alias("key"), F.col(domain_col).alias("domain"), _words(F.col(text_col)).alias("words")
    )
    # An empty text still gives one row, so that every document has a rate.
    summed = (
        texts.select("key", "domain", F.explode_outer("words").alias("word"))
        .join(F.broadcast(words), "word", "left")
        .groupBy("key", "domain")
        .agg(
            F.count("word").alias("tokens"),
            F.count("odds").alias("hits"),
            *[F.coalesce(F.sum(F.col("odds")[i]), F.lit(0.0)).alias(f"s{i}") for i in range(len(domains))],
        )
    )
    damped = F.least(F.lit(1.0), F.lit(float(_EVIDENCE)) / F.greatest("hits", F.lit(1)))
    scores = F.array(*[F.col(f"s{i}") * damped for i in range(len(domains))])
    return summed.select("key", F.when(F.col("domain").isin(domains), F.col("domain")).alias("domain"), "tokens", scores.alias("scores"))


def token_shares(scored: DataFrame, rows: dict[str, int], domains: list[str]) -> list[float]:
    """The share of each domain in all tokens. Documents without a recorded domain count in proportion to ``rows``."""
    sizes = dict(scored.groupBy("domain").agg(F.sum("tokens")).collect())
    unknown, known = sizes.pop(None, 0), sum(rows.values())
    tokens = [sizes.get(d, 0) + unknown * (rows.get(d, 0) / known if known else 1 / len(domains)) for d in domains]
    return [t / sum(tokens) if sum(tokens) else 1 / len(domains) for t in tokens]


def memberships(scored: DataFrame, shares: list[float], domains: list[str]) -> DataFrame:
    """``key, tokens`` and the posteriors ``p0, p1, ...`` of every document of ``domain_scores``.

    Before its words are read, a document belongs to the domains by their ``shares`` of all
    tokens; one with a recorded domain does so only as far as the record is doubted. What a
    domain gets from the documents of others thus stays small beside its own size, however
    small that is.
    """
    odds = []
    for i, (d, share) in enumerate(zip(domains, shares)):
        recorded = F.when(F.col("domain") == d, 1 - _DOUBT + _DOUBT * share).otherwise(_DOUBT * share)
        prior = F.when(F.col("domain").isNull(), share).otherwise(recorded)
        odds.append(prior * F.exp(F.col("scores")[i] - F.array_max("scores")))
    weighed = scored.select("key", "tokens", F.array(*odds).alias("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    shared = weighed.select("key", "tokens", "odds", total.alias("total"))
    return shared.select("key", "tokens", *[(F.col("odds")[i] / F.col("total")).alias(f"p{i}") for i in range(len(domains))])


def fit_rates(members: DataFrame, weights: list[float], least_rate: float = 0.0) -> Column:
    """The rate of each row of ``members`` as an expression over its posteriors.

    The target of a domain is its weight's share of all tokens, or of as many more as
    it takes for no domain to need less than ``least_rate``. A domain of weight 0 gets
    as little as that allows. Domains without tokens cannot be reached and are left out.
    A ``ValueError`` tells that no rates were found that meet the targets.
    """
    ps = [F.col(f"p{i}") for i in range(len(weights))]
    least, start = float(least_rate), max(1.0, least_rate)

    def projected(slopes: np.ndarray) -> Column:
        return F.greatest(F.lit(least), reduce(Column.__add__, [p * F.lit(float(x)) for p, x in zip(ps, slopes)], F.lit(start)))

    def totals(slopes: np.ndarray) -> np.ndarray:
        weighed = members.select(*ps, (projected(slopes) * F.col("tokens")).alias("weighed"))
        return np.array([x or 0.0 for x in weighed.agg(*[F.sum(p * F.col("weighed")) for p in ps]).first()])

    slopes = ahead = np.zeros(len(ps))
    found = totals(ahead)
    sizes = found / start
    shares = np.where(sizes > 0, weights, 0.0)
    if not shares.sum():
        return F.lit(start)
    shares /= shares.sum()
    wanted = shares > 0
    whole = max(sizes.sum(), (least * sizes[wanted] / shares[wanted]).max())
    targets = np.where(wanted, whole * shares, least * sizes)
    units = np.where(sizes > 0, sizes, 1.0)
    nearest, waited, momentum = np.inf, 0, 0
    for _ in range(_STEPS):
        missing = targets - found
        distance = np.abs(missing / units).max()
        if distance < _CLOSE:
            return projected(ahead)
        nearest, waited = (distance, 0) if distance < 0.99 * nearest else (nearest, waited + 1)
        if waited > _STALLED:
            break
        # Posteriors sum to one, so a whole step in units of the domains' sizes never overshoots.
        following = ahead + missing / units
        # Accelerated steps, starting anew when they lead away from the targets.
        momentum = momentum + 1 if missing @ (following - slopes) > 0 else 0
        ahead = following + momentum / (momentum + 3) * (following - slopes)
        slopes = following
        found = totals(ahead)
    raise ValueError(f"no rates found that meet the weights: totals {found.round().tolist()}, targets {targets.round().tolist()}")


def document_rates(
    docs: DataFrame, weights: dict[str, float], labelled: DataFrame | None = None, least_rate: float = 0.0,
    id_col: str = "doc_id", text_col: str = "text", domain_col: str = "source",
) -> DataFrame:
    """``key, tokens, rate`` and the likeliest ``domain`` of every distinct document.

    ``labelled`` (by default ``docs``) has the same columns and teaches the classifier.
    A document with a recorded domain is believed to belong there; one with none, or one
    not in ``weights``, is judged by its words, and without words belongs to all domains
    by their size. The driver holds a few numbers per domain.
    """
    if not weights or min(weights.values()) < 0 or not sum(weights.values()):
        raise ValueError("weights must not be negative, and one must be positive")
    domains = sorted(weights)
    labelled = labelled or docs
    rows = dict(labelled.where(F.col(domain_col).isin(domains)).groupBy(domain_col).count().collect())
    words = stored(domain_words(labelled, rows, domains, id_col, text_col, domain_col), "domain-words")
    scored = stored(domain_scores(docs, words, domains, id_col, text_col, domain_col), "domain-scores")
    members = stored(memberships(scored, token_shares(scored, rows, domains), domains), "domain-members")
    rate = fit_rates(members, [weights[d] for d in domains], least_rate)
    likeliest = F.array_max(F.array(*[F.struct(F.col(f"p{i}").alias("p"), F.lit(d).alias("domain")) for i, d in enumerate(domains)]))
    return members.select("key", "tokens", rate.alias("rate"), likeliest["domain"].alias("domain"))


def tempered_weights(
    docs: DataFrame, text_col: str = "text", domain_col: str = "source", power: float = 0.9
) -> dict[str, float]:
    """A weight for each domain: its characters of text to a power below one, which lifts small domains."""
    sizes = docs.where(F.col(domain_col).isNotNull()).groupBy(domain_col).agg(F.sum(F.length(text_col))).collect()
    return {r[0]: float(r[1]) ** power for r in sizes if r[1]}


def mix(
    docs: DataFrame, weights: dict[str, float], labelled: DataFrame | None = None, least_rate: float = 0.0,
    id_col: str = "doc_id", text_col: str = "text", domain_col: str = "source",
) -> DataFrame:
    """The mixture: rows of ``docs``, each as often as its rate says, with its columns as they were.

    A rate of 2.3 gives two copies, and a third one with odds of 0.3, drawn by a hash of the
    document. With a ``least_rate`` of 1 no document is lost. Without any weight, ``docs`` is
    returned. Null ids, texts and domains are allowed; an empty table gives no rows.
    """
    if not weights:
        return docs
    rates = document_rates(docs, weights, labelled, least_rate, id_col, text_col, domain_col)
    rates = rates.select(F.col("key").alias("__key"), F.col("rate").alias("__rate"))
    draw = F.pmod(F.xxhash64("__key", F.lit("copies")), F.lit(1 << 30)) / F.lit(1 << 30)
    copies = F.floor(F.col("__rate") + draw).cast("int")
    return (
        docs.withColumn("__key", _key(id_col, text_col, domain_col))
        .join(rates, "__key")
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies)))
        .select(*docs.columns)
    )


def rates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, source, tokens, domain, rate`` of every document, for a mixture that lifts small sources."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    weights = tempered_weights(docs)
    keyed = docs.select("doc_id", "source", _key("doc_id", "text", "source").alias("key"))
    if not weights:
        return keyed.select("doc_id", "source", F.lit(None).cast("long").alias("tokens"), F.lit(None).cast("string").alias("domain"), F.lit(1.0).alias("rate"))
    return keyed.join(document_rates(docs, weights), "key").select("doc_id", "source", "tokens", "domain", "rate")
