"""Document rates that bring a corpus to target shares of tokens by domain.

No document carries its domain, so membership is soft. A softmax classifier,
fitted on the labelled table, gives each document a probability for every
domain. Its features are the shares that words have among a text's words, and
an L1 penalty leaves only the few hundred words that matter.

Rates are the solution of a least-squares problem over all documents: with
them, the expected tokens of each domain stand in the wanted ratio to those of
the first. Each step of projected gradient descent is one aggregation over the
documents. Steps add up before the projection, so a rate follows from the
document's probabilities and one multiplier for each domain, and only the
multipliers pass through Spark's driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.session import checkpoint_dir
from tatami.sources.tables import read_table

TARGETS = {"good": 0.975, "poor": 0.02, "toxic": 0.005}
LABELLED = 10_000       # most labelled documents that the classifier is fitted on
VOCABULARY = 1 << 15    # most words it may choose from
PENALTY, FITTING = 5e-4, 50
ADDED, ROUNDS = 4096, 3     # most words that join the classifier at once, and how often
RUN = 5                 # words in the runs that nearly equal texts are known by
WORD_GAPS = r"[ \t-\r]+"
AGAIN = "<again>"       # stands for a word that repeats the one before it
STEPS, CLOSE, PULL = 60, 1e-4, 1e-3


def labelled_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of the documents with labels: toxic ones, and the rest by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null")


def count_words(text: Column) -> Column:
    """How many words white space separates; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, WORD_GAPS), lambda w: w != "")), F.lit(0)).cast("long")


def terms(text: Column) -> Column:
    """Words in lower case and, apart from them, runs of signs."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"([^\p{L}\p{N}\s]+)", " $1 ")
    return F.filter(F.split(spaced, r"\s+"), lambda w: w != "")


def marked_repeats(words: str) -> Column:
    """The terms in column ``words``, with those that repeat the one before replaced by one common mark."""
    return F.transform(words, lambda w, k: F.when((k > 0) & (F.get(words, k - 1) == w), F.lit(AGAIN)).otherwise(w))


def without_copies(labelled: DataFrame) -> DataFrame:
    """``labelled`` (domain, words) with one text for equal and, mostly, for nearly equal ones of a domain.

    Texts count as copies when the smallest and the largest hash of their runs
    of words are the same, which few edits leave as they are.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (RUN - 1), F.lit(1)))
    runs = labelled.withColumn("_runs", F.transform(starts, lambda k: F.xxhash64(F.slice("words", k, RUN))))
    return runs.groupBy("domain", F.array_min("_runs"), F.array_max("_runs")).agg(F.min("words").alias("words")).select("domain", "words")


def steepness(shares: DataFrame, chances: list[Column]) -> np.ndarray:
    """For each word, how fast the loss falls at most with its weight for a domain, by the word's spread.

    A word without weight is rightly left out when this is no more than the penalty.
    """
    share = F.col("features")
    # Summaries take no negative weights, so errors are counted from -1.
    errors = [1 + chance - (F.col("label") == k).cast("double") for k, chance in enumerate(chances)]
    sums = shares.agg(F.count("*"), Summarizer.mean(share), Summarizer.std(share), *[F.sum(e) for e in errors], *[Summarizer.mean(share, e) for e in errors]).first()
    n, mean, spread, weights, means = sums[0], sums[1].toArray(), sums[2].toArray(), sums[3:3 + len(errors)], sums[3 + len(errors):]
    slopes = np.abs([m.toArray() * (w / n) - mean for w, m in zip(weights, means)]).max(axis=0)
    return np.divide(slopes, spread, out=np.zeros_like(slopes), where=spread > 0)


def fit_softmax(shares: DataFrame) -> tuple[list[int], np.ndarray, np.ndarray]:
    """(places of the words with weight, weights by label and word, intercepts by label) for ``shares`` (label, features).

    Most words end without weight. Fitting starts with those that tell labels
    apart best and then takes in others that the penalty would give weight.
    That leads to the classifier of all words, but the many vectors that each
    step makes on Spark's driver stay short.
    """
    counts = {int(r.label): r["count"] for r in shares.groupBy("label").count().collect()}
    parts = np.array([counts.get(k, 0) / sum(counts.values()) for k in range(max(counts) + 1)])
    scored, chances, tried = shares, [F.lit(float(p)) for p in parts], set()
    used, weights, intercepts = [], np.zeros((len(parts), 0)), np.log(np.maximum(parts, 1e-20))
    for _ in range(ROUNDS):
        steep = steepness(scored, chances)
        steep[used] = 0
        new = {int(w) for w in np.argsort(-steep, kind="stable")[:ADDED] if steep[w] > PENALTY}
        if not new - tried:
            break
        tried, chosen = tried | new, sorted(new.union(used))
        sliced = VectorSlicer(inputCol="features", outputCol="chosen", indices=chosen).transform(shares)
        model = LogisticRegression(featuresCol="chosen", family="multinomial", regParam=PENALTY, elasticNetParam=1.0, maxIter=FITTING).fit(sliced)
        weights, intercepts = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        kept = weights.any(axis=0)
        used, weights = [w for w, k in zip(chosen, kept) if k], weights[:, kept]
        scored = model.transform(sliced).select("label", "features", vector_to_array("probability").alias("chances"))
        chances = [F.get("chances", F.lit(k)) for k in range(len(weights))]
    return used, weights, intercepts


def fit_domains(labelled: DataFrame, domains: list[str]) -> tuple[list[str], list[list[float]], list[float]]:
    """(words, weights by domain, intercept by domain) of a classifier for ``labelled`` (text, domain).

    A domain without examples gets an intercept that makes it impossible.
    """
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    rows = without_copies(labelled.select("domain", terms(F.col("text")).alias("words")).where("size(words) > 0"))
    rows = rows.select(number.cast("double").alias("label"), marked_repeats("words").alias("words")).where("label >= 0").checkpoint()
    seen = {int(r.label) for r in rows.select("label").distinct().collect()}
    alone = [0.0 if k in seen or (k == 0 and not seen) else -50.0 for k in range(len(domains))]
    common = rows.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count().where("count >= 5")
    if len(seen) < 2 or common.isEmpty():
        return [], [[] for _ in domains], alone
    counter = CountVectorizer(inputCol="words", outputCol="counts", minDF=5, vocabSize=VOCABULARY).fit(rows)
    shares = Normalizer(p=1.0, inputCol="counts", outputCol="features").transform(counter.transform(rows)).select("label", "features")
    shares = shares.repartition(4).checkpoint()     # so few that each step adds them up in one stage
    used, weights, intercepts = fit_softmax(shares)
    found = [weights[d].tolist() if d < len(weights) else [0.0] * len(used) for d in range(len(domains))]
    intercepts = [float(intercepts[d]) if d in seen else -50.0 for d in range(len(domains))]
    vocabulary = counter.vocabulary     # fetched whole from the JVM each time it is asked for
    return [vocabulary[k] for k in used], found, intercepts


def with_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, its number of words, and the probability of each domain as ``p_<domain>``.

    ``labelled`` holds (id, domain). Labels that are null or point at no
    document are left out; without any, all texts are of the first domain.
    Texts without words are, too.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop(*[c for c in ("n_tokens", *[f"p_{d}" for d in domains]) if c not in (id_col, text_col)])
    sample = labelled.select(F.col(labelled.columns[0]).alias(id_col), "domain").orderBy(F.xxhash64(id_col), id_col, "domain").limit(LABELLED)
    # Stored before it is split into words, or the whole corpus would be split ahead of the join.
    known = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col).select("text", "domain")
    known = known.repartition(docs.sparkSession.sparkContext.defaultParallelism).checkpoint()
    words, weights, intercepts = fit_domains(known, domains)

    kept = docs.withColumn("_terms", terms(F.col(text_col)))
    kept = kept.withColumn("_size", F.size("_terms")).withColumn("_places", F.filter(
        F.transform(marked_repeats("_terms"), lambda w: F.when(w.isin(words), F.array_position(F.lit(words), w)).otherwise(0).cast("int")),
        lambda k: k > 0) if words else F.array().cast("array<int>"))
    score = lambda row, start: start + F.aggregate("_places", F.lit(0.0), lambda total, k: total + F.get(F.lit(row), k - 1)) / F.greatest("_size", F.lit(1))
    kept = kept.withColumn("_scores", F.array(*[score(row, b) if words else F.lit(b) for row, b in zip(weights, intercepts)]))
    kept = kept.withColumn("_odds", F.transform("_scores", lambda s: F.exp(s - F.array_max("_scores"))))
    whole = F.aggregate("_odds", F.lit(0.0), lambda total, o: total + o)
    chance = lambda k: F.when(F.col("_size") == 0, float(k == 0)).otherwise(F.get("_odds", F.lit(k)) / whole)
    return kept.select(*docs.columns, count_words(F.col(text_col)).alias("n_tokens"), *[chance(k).alias(f"p_{d}") for k, d in enumerate(domains)])


def with_rates(members: DataFrame, targets: dict[str, float], most: float = 1.0) -> DataFrame:
    """``members`` (n_tokens, p_<domain>...) with the ``rate`` that each document enters the mix at, from 0 to ``most``.

    Expected tokens, the sums of rate * n_tokens * p_<domain>, come to stand in
    the ratio of ``targets``; the first target must be above 0. Documents
    surely of the first domain keep a rate of about 1. Where targets can't be
    reached, as when a domain is too rare for ``most``, rates come as near as
    they can without leaving documents of other domains out.
    """
    checkpoint_dir(members.sparkSession)
    first, *others = targets
    excess = {d: F.col(f"p_{d}") - F.lit(targets[d] / targets[first]) * F.col(f"p_{first}") for d in others}
    table = members.where("n_tokens > 0").select(F.col("n_tokens").cast("double").alias("n"), *[e.alias(d) for d, e in excess.items()]).checkpoint()
    size = sum((F.abs(F.col(d)) for d in others), F.lit(0.0))
    scale = table.agg(*[F.sum(F.col("n") * F.abs(F.col(d)) * size).alias(d) for d in others]).first() if others else {}

    def rate(pulls: dict[str, float], of: dict[str, Column]) -> Column:
        return F.least(F.greatest(1 - sum((F.lit(x) * of[d] for d, x in pulls.items()), F.lit(0.0)), F.lit(0.0)), F.lit(float(most)))

    pulls = dict.fromkeys(others, 0.0)
    for _ in range(STEPS if others and scale[0] else 0):
        error = table.agg(*[F.sum(F.col("n") * F.col(d) * rate(pulls, {o: F.col(o) for o in others})).alias(d) for d in others]).first()
        after = {d: max(x + error[d] / scale[d] - PULL * x, 1.0 - most) for d, x in pulls.items()}
        moved, pulls = max(abs(after[d] - pulls[d]) for d in others), after
        if moved < CLOSE:
            break
    return members.withColumn("rate", F.when(F.col("n_tokens") == 0, 1.0).otherwise(rate(pulls, excess)))


def with_copies(rated: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``rated`` with ``copies``: the whole part of the rate, and once more with the rest as its chance.

    The draw is a hash of the id and of what is known of the text, so rows without an id have draws of their own.
    """
    known = [c for c in rated.columns if c == "n_tokens" or c.startswith("p_")]
    draw = F.pmod(F.xxhash64(F.col(id_col), *known, F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, most: float = 1.0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the chance of each domain as ``p_<domain>``, ``rate`` and ``copies``.

    ``labelled`` holds the id and the domain of some documents, and ``targets``
    each domain's share of the tokens. ``copies`` is how often a document
    enters the mix. A null text is empty; texts without words stay once.
    Repeated rows share their fate. Without labels all rates are 1. Input
    columns with the names of new ones are replaced. An empty table gives no
    rows.
    """
    docs = docs.drop(*[c for c in ("rate", "copies") if c not in (id_col, text_col)])
    # Rates and copies name the chances many times over; stored, each text is scored once.
    members = with_domains(docs, labelled, list(targets), id_col, text_col).checkpoint()
    return with_copies(with_rates(members, targets, most), id_col)


def mixing_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """How often each document enters the mix."""
    checkpoint_dir(spark)
    docs, labelled = read_table(spark, root, "documents").select("doc_id", "text"), labelled_domains(read_table(spark, root, "labels"))
    members = with_domains(docs, labelled, list(TARGETS)).drop("text").checkpoint()
    return with_copies(with_rates(members, TARGETS))
