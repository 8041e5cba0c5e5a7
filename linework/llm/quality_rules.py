"""Text quality from a sparse ensemble of rules.

Statistics of a text feed shallow decision trees; every path from a root is a rule, a
conjunction of thresholds. Logistic regression with a lasso penalty weighs the rules and drops
most of them. What remains is compiled into one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.language_id import held_out
from linework.llm.tables import broadcast_if_small, read_table, save

# Labelled texts that the rules are learnt from, about.
FIT_ROWS = 20_000
TREES = 20
DEPTH = 3
PENALTY = 0.002
CONDITION = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


@dataclass(frozen=True)
class Condition:
    """``statistic <= threshold``, or its opposite if ``above``."""

    statistic: int
    threshold: float
    above: bool


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and the constant that they add to."""

    rules: list[tuple[Rule, float]]
    constant: float


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``statistics``, an array of numbers about ``text``.

    In order: log length; letters to a word; distinct words and distinct lines as shares of
    all; words to a line (log); capitals and signs as shares of the length. A null text counts
    as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # A generator builds the lists once; a projection would be merged with those that use
    # them and split the text again for every use.
    lists = F.struct(text.alias("text"), F.split(F.lower(text), r"\s+").alias("words"), F.split(text, "\n").alias("lines"))
    split = docs.select(*keep, F.explode(F.array(lists)).alias("of"))
    whole, words, lines = F.col("of.text"), F.col("of.words"), F.col("of.lines")
    length = F.greatest(F.length(whole), F.lit(1))

    def share(pattern: str) -> Column:
        return (F.length(whole) - F.length(F.regexp_replace(whole, pattern, ""))) / length

    numbers = F.array(
        F.log1p(F.length(whole).cast("double")),
        length / F.size(words),
        F.size(F.array_distinct(words)) / F.size(words),
        F.size(F.array_distinct(lines)) / F.size(lines),
        F.log1p(F.size(words) / F.size(lines)),
        share(r"\p{Lu}+"),
        share(r"[^\p{L}\p{N}\s.,]+"),
    )
    return split.select(*keep, F.explode(F.array(F.struct(numbers.alias("numbers")))).alias("s")).select(
        *keep, F.col("s.numbers").alias("statistics")
    )


def tree_rules(description: str) -> list[Rule]:
    """The rules in a tree ensemble's text description: every path of conditions once."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        found = CONDITION.match(line)
        if found:
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, Condition(int(found[3]), float(found[5]), found[4] == ">")))
            rules[tuple(c for _, c in path)] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def holds(rule: Rule, values: str) -> Column:
    """1.0 where ``rule`` holds for the array column ``values``, else 0.0."""
    met = F.lit(True)
    for c in rule:
        value = F.get(values, F.lit(c.statistic))
        met = met & (value > c.threshold if c.above else value <= c.threshold)
    return met.cast("double")


def learn_rules(labelled: DataFrame) -> RuleModel:
    """Rules and weights from ``(label, statistics)``, a table of bounded size.

    If only one label occurs, the model is a constant that predicts it; without any label it
    gives 0.5. Texts that are all alike make no rules: the model is then the share of label 1.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel([], {0: -4.0, 1: 4.0}.get(next(iter(counts), None), 0.0))
    rare = min(counts.values())
    balance = F.when(F.col("label") == 1, rare / counts[1]).otherwise(rare / counts[0])
    rows = labelled.select("statistics", F.col("label").cast("double").alias("label"), balance.alias("weight"))
    forest = RandomForestClassifier(featuresCol="features", numTrees=TREES, maxDepth=DEPTH, weightCol="weight", seed=5)
    trees = forest.fit(rows.withColumn("features", array_to_vector("statistics")))
    rules = tree_rules(trees.toDebugString)
    if not rules:
        return RuleModel([], math.log(counts[1] / counts[0]))
    met = rows.select("label", array_to_vector(F.array(*[holds(r, "statistics") for r in rules])).alias("features"))
    met = save(met, "rules-met")  # every step of the fit reads it again
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=50).fit(met)
    weighted = [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w]
    return RuleModel(weighted, float(lasso.intercept))


def compile_rules(model: RuleModel, values: str) -> Column:
    """The probability of label 1 as an expression over the array column ``values``."""
    total = F.lit(model.constant)
    for rule, weight in model.rules:
        total = total + weight * holds(rule, values)
    return 1 / (1 + F.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> RuleModel:
    """A model of ``labels.quality`` from the statistics of about ``fit_rows`` labelled texts.

    Labels that are neither 0 nor 1 are left out.
    """
    known = save(labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").alias("label")), "labels")
    share = min(1.0, fit_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    fitted = docs.join(broadcast_if_small(save(chosen, "labels-chosen")), "doc_id")
    # About FIT_ROWS rows of a few numbers: a few partitions keep the many short jobs short.
    return learn_rules(save(with_statistics(fitted, ["label"]), "labelled-statistics").coalesce(4))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``docs`` without ``text``, with ``score`` from 0 to 1 and ``predicted``, 1 from a score of
    0.5. Null and empty texts are scored too."""
    columns = [c for c in docs.columns if c != "text"]
    scored = with_statistics(docs, columns).select(*columns, compile_rules(model, "statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document: ``(doc_id, held_out, score, predicted)``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    model = fit_quality(docs, labels)
    return score_quality(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
