"""Document quality by hierarchical empirical Bayes.

A naive Bayes classifier reads a document's own measurements. Its site is the
prior: the share of good documents under the host and under the path, each
drawn towards the level above, the more the fewer documents it has. A site
with few pages is thus judged like the average one, and a document's own text
decides wherever it is clear.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.quality_rules import MEASURES, measure
from fleetscope.llm.texts import map_column, saved, table

#: How many documents' worth of evidence the level above has in a site's share.
HOST_WEIGHT = 50.0
PATH_WEIGHT = 50.0
#: Documents with at least this chance of being good are kept.
KEEP = 0.5

#: Binned measurements that the classifier reads.
FEATURES = {
    "length": "least(cast(log2(n_words + 1) as int), 12)",
    "word_length": "least(cast(2 * word_chars / greatest(n_words, 1) as int), 60)",
    "symbols": "least(cast(10 * n_symbols / greatest(n_words, 1) as int), 20)",
    "repeated_words": "cast(10 * n_repeat_words / greatest(n_words, 1) as int)",
    "repeated_lines": "cast(10 * n_dup_lines / greatest(n_lines, 1) as int)",
}


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def likelihood_ratios(measured: DataFrame) -> dict[str, dict[int, float]]:
    """For each feature's bins, the log of good over bad likelihood, smoothed.

    ``measured`` has the features and ``good`` (0 or 1). The counts have one row
    for each bin, so the driver holds about a hundred numbers.
    """
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("bin")) for n in FEATURES])
    counts = (
        measured.where("good is not null")
        .select("good", F.explode(pairs).alias("f"))
        .groupBy("f.name", "f.bin")
        .agg(F.sum("good").alias("good"), F.count("*").alias("n"))
        .toPandas()
    )
    ratios = {}
    for name, rows in counts.groupby("name"):
        good, bad = rows["good"] + 1.0, rows["n"] - rows["good"] + 1.0
        from_bins = (good / good.sum()) / (bad / bad.sum())
        ratios[name] = dict(zip(rows["bin"].astype(int), from_bins.map(float)))
    return ratios


def score_quality(docs: DataFrame, labels: DataFrame, host: str, path: str) -> DataFrame:
    """One row per document: ``doc_id``, the site's shares and ``score``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1, nulls ignored). ``host``
    and ``path`` name columns of ``docs``; nulls there form a site of their own.
    A document's own evidence is left out of its site's shares. Null and empty
    texts are measured as having no words. Without labels all scores are 0.5.
    """
    sites = docs.select("doc_id", "text", F.col(host).alias("host"), F.col(path).alias("path"))
    texts = sites.withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))
    measured = map_column(texts, "text", MEASURES, lambda: lambda rows: [measure(t) for t in rows])
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
    features = saved(
        measured.withColumns({k: F.expr(v) for k, v in FEATURES.items()})
        .select("doc_id", "host", "path", *FEATURES)
        .join(known, "doc_id", "left")
    )
    prior = features.agg(F.coalesce(F.avg("good"), F.lit(0.5))).first()[0]
    prior = min(max(prior, 0.01), 0.99)
    evidence = F.lit(0.0)
    for name, bins in likelihood_ratios(features).items():
        value = reduce(lambda c, b: c.when(F.col(name) == b[0], b[1]), bins.items(), F.when(F.lit(False), 1.0))
        evidence = evidence + F.log(value.otherwise(1.0))
    judged = features.withColumn("evidence", evidence).withColumn(
        "belief", 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(F.lit(prior)))))
    )
    paths = judged.groupBy("host", "path").agg(F.sum("belief").alias("path_sum"), F.count("*").alias("path_n"))
    hosts = paths.groupBy("host").agg(F.sum("path_sum").alias("host_sum"), F.sum("path_n").alias("host_n"))
    levels = (
        paths.alias("p").join(hosts.alias("h"), F.expr("p.host <=> h.host"))
        .select("p.*", "host_sum", "host_n").alias("s")
    )
    joined = judged.alias("d").join(levels, F.expr("d.host <=> s.host and d.path <=> s.path"))
    host_share = (F.col("host_sum") - F.col("belief") + HOST_WEIGHT * prior) / (
        F.col("host_n") - 1 + HOST_WEIGHT
    )
    path_share = (F.col("path_sum") - F.col("belief") + PATH_WEIGHT * F.col("host_share")) / (
        F.col("path_n") - 1 + PATH_WEIGHT
    )
    score = 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(F.col("path_share")))))
    return (
        joined.select("d.*", "host_sum", "host_n", "path_sum", "path_n")
        .withColumn("host_share", host_share)
        .withColumn("path_share", path_share)
        .select("doc_id", "host", "path", "host_share", "path_share", score.alias("score"))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good, with its source as host and language as path."""
    scores = score_quality(
        table(spark, folder, "documents"), table(spark, folder, "labels"), "source", "lang"
    )
    return scores.withColumn("kept", F.col("score") >= KEEP)
