"""Credentials in documents.

A pattern first finds every string that could be a credential: values assigned to a word such as
"password", in any characters; elsewhere runs of at least twelve letters, digits and joining characters
with a digit among them, and of at least sixteen capitals. Most are harmless, such as card numbers,
identifiers and file names. A random forest, trained on labelled findings, tells them apart by the string's length,
how often neighbouring characters change their kind, how much of it common words cover, whether it
belongs to a path, and the words around it. The value itself is no feature. Everything is built from
Spark's own functions and estimators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.stored import stored

#: Characters of the text before and after a candidate in which its neighbours are looked for.
AROUND = 40
#: Words that announce a credential, and words that announce something harmless.
SECRET_WORDS = ["access", "api", "auth", "bearer", "credential", "key", "login", "passwd",
                "password", "private", "pwd", "secret", "token"]
_ANNOUNCED = f"(?i:{'|'.join(SECRET_WORDS)})"
#: A value behind a word that announces it, or a long run; a run that starts with such a word and an
#: equals sign is left to the first case. Nearly all places in a text fail one of the first two tests,
#: and nearly all others a short one before the search for the announcing word, which is slow.
CANDIDATE = (
    r"(?<![\w+/.-])(?=[^\s\"'`<>]{5})(?:"
    r"(?<=[:=]\s{0,2}[\"'`]?)"
    rf"(?<={_ANNOUNCED}[\"']?\s{{0,2}}[:=]\s{{0,2}}[\"'`]?)[^\s\"'`<>:=][^\s\"'`<>]{{4,}}(?<![.,;:!?)])"
    r"|(?<!=)(?=[\w+/.=-]{12})(?=[A-Za-z+/_.=-]*+\d|[A-Z]{16})"
    rf"(?![\w-]{{0,40}}{_ANNOUNCED}=[^\s=])"
    r"(?:(?=[A-Za-z+/_.=-]*+\d)[\w+/.=-]{11,}[\w+/=-]|[A-Z]{16,}+(?![\w+/=-])))")
HARMLESS_WORDS = ["build", "card", "checksum", "commit", "digest", "example", "hash", "id",
                  "invoice", "order", "sample", "serial", "sha", "test", "uuid", "version"]
FEATURES = ["length", "digits", "capitals", "marks", "kind_changes", "case_changes", "covered",
            "in_path", "secret_words", "harmless_words", "quoted", "assigned"]


def candidates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``found``, ``before`` and ``after`` of every string that could be a
    credential; nothing for empty and missing texts."""
    found = F.regexp_extract_all("text", F.lit(CANDIDATE), 0)
    gaps = F.split("text", CANDIDATE, -1)
    passed = F.length(F.array_join(F.slice("gaps", F.lit(1), F.col("at") + 1), "")) \
        + F.length(F.array_join(F.slice("all", F.lit(1), F.col("at")), ""))
    start = F.col("start")
    return (documents.select("doc_id", "text").where(F.col("text").rlike(CANDIDATE))
            .select("doc_id", "text", found.alias("all"), gaps.alias("gaps"))
            .select("*", F.posexplode("all").alias("at", "found"))
            .select("doc_id", "text", passed.alias("start"), "found")
            .select("doc_id", "start", "found",
                    F.substring("text", F.greatest(start - AROUND, F.lit(0)) + 1,
                                F.least(start, F.lit(AROUND))).alias("before"),
                    F.substring("text", start + F.length("found") + 1, F.lit(AROUND))
                    .alias("after")))


def common_words(documents: DataFrame, count: int = 1000) -> list[str]:
    """The most frequent words of three to twelve letters over all documents."""
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\w)[a-z]{3,12}(?!\w)"), 0))
    counted = documents.select(words.alias("word")).groupBy("word").count()
    return [row["word"] for row in counted.orderBy(F.desc("count"), "word").limit(count).collect()]


def _with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    text = F.col("found")
    length = F.length(text)

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    def words(choices: list[str]) -> Column:
        near = F.lower(F.concat_ws(" ", "before", F.regexp_extract(text, "^(.*)=", 1), "after"))
        return F.regexp_count(near, F.lit(rf"(?<![a-z])(?:{'|'.join(choices)})(?![a-z])"))

    runs = F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,}"), 0)
    known = F.array(*map(F.lit, dictionary)) if dictionary else F.array().cast("array<string>")
    covered = F.aggregate(F.filter(runs, lambda run: F.array_contains(known, run)), F.lit(0),
                          lambda total, run: total + F.length(run))
    return findings.withColumns({name: value.cast("double") for name, value in {
        "length": length, "digits": share(r"\d"), "capitals": share("[A-Z]"),
        "marks": share("[^A-Za-z0-9]"),
        "kind_changes": share(r"\d(?=[A-Za-z])|[A-Za-z](?=\d)"),
        "case_changes": share("[a-z](?=[A-Z])"), "covered": covered / length,
        "in_path": F.concat("before", text).rlike(r"(?:https?:|[\w.-]+/)\S*$"),
        "secret_words": words(SECRET_WORDS), "harmless_words": words(HARMLESS_WORDS),
        "quoted": F.col("before").rlike("[\"'`]$"),
        "assigned": F.col("before").rlike("[=:]\\s*[\"'`]?$") | text.rlike("[A-Za-z]=."),
    }.items()})


def fit_filter(findings: DataFrame, dictionary: list[str], trees: int = 20) -> PipelineModel:
    """Train the forest on ``found``, ``before``, ``after`` and ``is_secret``, which need both
    values. ``dictionary`` holds the common words."""
    labelled = _with_features(findings, dictionary).withColumn(
        "label", F.col("is_secret").cast("double"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=3, featureSubsetStrategy="sqrt")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            forest]).fit(labelled.select("label", *FEATURES))


def find_secrets(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``length`` in characters, and ``score`` from 0.5 to 1 of every
    string in ``documents`` that the forest takes for a credential.

    ``findings`` is a bounded table of labelled ones, see :func:`fit_filter`. If all of them have
    the same label there is nothing to learn, and all candidates are returned with a score of 1, or
    none.
    """
    found = stored(candidates(documents), "candidates")
    findings = stored(findings.where("is_secret IS NOT NULL"), "findings")
    labels = {row[0] for row in findings.select("is_secret").distinct().collect()}
    if len(labels) < 2:
        return found.where(F.lit(labels != {False})).select(
            "doc_id", "start", F.length("found").alias("length"), F.lit(1.0).alias("score"))
    dictionary = common_words(documents)
    scored = fit_filter(findings, dictionary).transform(_with_features(found, dictionary))
    return scored.select("doc_id", "start", F.length("found").alias("length"),
                         vector_to_array("probability")[1].alias("score")).where("score >= 0.5")
