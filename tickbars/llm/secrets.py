"""Credentials left in texts: wide candidates by pattern, false ones removed by a random forest.

Everything runs as DataFrame expressions and Spark's own forest. The forest learns from findings
that were labelled before; it sees how a candidate is built, how much of it is ordinary words,
whether it looks like a path, and which words stand next to it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.sampling import draw

#: A candidate: a whole run of 16 or more characters of a key alphabet with a digit among them. An
#: equals sign belongs to it only as padding at its end; elsewhere it parts a name from its value.
LEAST_LENGTH, LETTERS = 16, "A-Za-z0-9+/_.-"
CANDIDATE = rf"(?<![{LETTERS}])(?=[A-Za-z+/_.-]*+[0-9])[{LETTERS}]{{{LEAST_LENGTH},}}+(?:={{1,2}}(?![={LETTERS}]))?"
NAMES = r"(?i)(token|secret|passw|pwd|api_?key|access_?key|private|credential|auth|bearer)"
FEATURES = ["length", "kinds", "changes", "distinct", "digits", "hexadecimal", "known_letters", "slashes", "named", "assigned", "quoted"]
#: Words that count as ordinary ones, and labelled findings learned from for each label.
DICTIONARY, SAMPLE = 300, 5000


def dictionary(docs: DataFrame, size: int = DICTIONARY) -> list[str]:
    """The most frequent words of four letters or more over all texts."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word") >= 4)
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: doc_id, place (number of its word in the text), candidate, before and after.

    A word, such as a URL or a line of JSON, may hold several candidates. ``before`` and ``after`` are
    what stands next to a candidate in its word, as far as the neighbouring candidate; the first one
    also has the three words before, the last one the next word. Null and empty texts have none.
    Other columns are ignored.
    """
    words, end = F.col("words"), F.size("words")
    fits = lambda w: (F.length(w) >= LEAST_LENGTH) & w.rlike(CANDIDATE)
    places = F.filter(F.transform(words, lambda w, i: F.when(fits(w), i)), lambda i: i.isNotNull())
    found = F.transform(places, lambda i: F.struct(
        i.alias("place"), F.element_at(words, i + 1).alias("word"),
        F.array_join(F.slice(words, F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))), " ").alias("earlier"),
        F.when(i + 2 <= end, F.element_at(words, F.least(i + 2, end))).otherwise("").alias("later")))
    rows = docs.select("doc_id", F.split("text", r"\s+").alias("words")).select("doc_id", F.explode(found).alias("f")).select("doc_id", "f.*")
    rows = rows.withColumns({"keys": F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)), "between": F.split("word", CANDIDATE)})
    keys, between = F.col("keys"), F.col("between")
    each = F.transform(keys, lambda key, i: F.struct(
        key.alias("candidate"),
        F.when(i == 0, F.concat_ws(" ", "earlier", between[0])).otherwise(F.concat(F.get(keys, i - 1), between[i])).alias("before"),
        F.when(i == F.size(keys) - 1, F.concat_ws(" ", between[i + 1], "later")).otherwise(between[i + 1]).alias("after")))
    return rows.select("doc_id", "place", F.explode(each).alias("f")).select("doc_id", "place", "f.*")


def _share(text: str, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def with_features(findings: DataFrame, words: list[str]) -> DataFrame:
    """Add the columns FEATURES, all numbers."""
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace("candidate", "[0-9]+", "9"), "[a-z]+", "a"), "[A-Z]+", "A")
    letters = F.split("candidate", "")
    known = "(?i)(" + "|".join(sorted(words, key=lambda w: (-len(w), w))) + ")" if words else "(?!)"
    values = {
        "length": F.length("candidate"),
        "kinds": F.size(F.array_distinct(F.split(shape, ""))),
        "changes": F.length(shape) / F.length("candidate"),
        "distinct": F.size(F.array_distinct(letters)) / F.length("candidate"),
        "digits": _share("candidate", "[^0-9]"),
        "hexadecimal": _share("candidate", "[^0-9a-fA-F]"),
        "known_letters": 1 - _share("candidate", known),
        "slashes": F.length("candidate") - F.length(F.regexp_replace("candidate", "[/.]", "")),
        "named": F.col("before").rlike(NAMES),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$"),
        "quoted": F.col("before").rlike("[\"']$"),
    }
    return findings.withColumns({k: v.cast("double") for k, v in values.items()})


def learn_forest(labelled: DataFrame, words: list[str], sample: int = SAMPLE, seed: int = 3) -> PipelineModel | None:
    """Fit on labelled findings (label 1: a secret), at most about ``sample`` of each label; None without both labels."""
    rows = with_features(draw(labelled.where("label IN (0, 1)"), "label", sample), words).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        shaped = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=seed).fit(shaped.transform(rows))
        return PipelineModel([shaped, forest])
    finally:
        rows.unpersist()


def score_findings(findings: DataFrame, forest: PipelineModel | None, words: list[str]) -> DataFrame:
    """Add score, the chance that a finding is a secret; without a forest every finding counts as one."""
    if forest is None:
        return findings.withColumn("score", F.lit(1.0))
    scored = forest.transform(with_features(findings, words))
    return scored.withColumn("score", vector_to_array("probability")[1]).select(*findings.columns, "score")
