"""Secrets in texts, with a random forest that sorts out what only looks like one.

Any long run of letters, digits and a few signs is a finding.  Most are no secrets but long
words, paths or names.  A random forest judges each finding by its length, by how often the
kind of character changes, by how much of it everyday words cover, by how path-like it is and
by the words next to it.  Everything runs as DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.storage import stored
from tripflow.sources.tables import read_table

THRESHOLD = 0.5
MOST_LABELLED = 20_000  # findings of each class that the forest is trained on
DICTIONARY_WORDS = 400
_RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
# The 160 characters before a run, which may hold other runs.  Line feeds put before each text
# let the first runs have as many.
_LEFT = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{16})(?<=([\s\S]{160}))[A-Za-z0-9+/_-]+"
_MARGIN = "\n" * 160
# Of these, the begin of the word that holds the run, and up to two words before it.
_BEFORE = r"(?:\S{1,60}[ \t]{1,3}){0,2}\S*\z"
# Formats that are secrets for sure: an access key id, a private token, a named credential.
_CERTAIN = (
    r"^AKIA[0-9A-Z]{16}$",
    r"^gh[pousr]_[A-Za-z0-9]{36,}$",
    r"^xox[abprs]-[A-Za-z0-9-]{10,}$",
)
_NAMED = r"(?i)(?:password|passwd|secret|token|(?:api|access)_?key)[\"']?\s*[=:]\s*[\"']?$"
_HINT = r"(?i)pass|secret|token|key|auth|credential|login"
_FEATURES = ["length", "changes", "digits", "capitals", "dictionary", "path", "hints", "assigned"]


def findings(docs: DataFrame) -> DataFrame:
    """Every candidate in the texts: ``doc_id, before`` (what stands left of it, with up to two
    words) and ``finding``.  A word can hold several.  NULL and empty texts have none; repeats
    are kept."""
    text = F.concat(F.lit(_MARGIN), "text")
    left, runs = (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for pattern, group in ((_LEFT, 1), (_RUN, 0)))
    found = docs.select("doc_id", F.inline(F.arrays_zip(left.alias("left"), runs.alias("finding"))))
    return found.select("doc_id", F.regexp_extract("left", _BEFORE, 0).alias("before"), "finding")


def everyday_words(found: DataFrame) -> str:
    """A pattern of the most frequent words of 3 letters and more next to findings, longest
    first.  Counted over all findings, so it follows the corpus' languages."""
    words = (
        found.select(F.explode(F.regexp_extract_all(F.lower("before"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(DICTIONARY_WORDS)
        .toArrow()["word"]
        .to_pylist()
    )
    return "|".join(sorted(words, key=lambda x: (-len(x), x))) or r"\b\B"


def measured(found: DataFrame, everyday: str) -> DataFrame:
    """The findings with what the forest looks at, as numbers."""
    length = F.length("finding")

    def share(pattern: str) -> Column:
        return F.regexp_count("finding", F.lit(pattern)) / length

    numbers = {
        "length": length.cast("double"),
        "changes": share(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "digits": share(r"[0-9]"),
        "capitals": share(r"[A-Z]"),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower("finding"), everyday, "")) / length,
        "path": share(r"/") + F.when(F.col("before").rlike(r"(?:/|\\|\.|www)\S*$"), 1.0).otherwise(0.0),
        "hints": F.regexp_count("before", F.lit(_HINT)).cast("double"),
        "assigned": F.when(F.col("before").rlike(r"[=:]\s*[\"']?$"), 1.0).otherwise(0.0),
    }
    return found.select("*", *(x.alias(name) for name, x in numbers.items()))


def format_labels(found: DataFrame) -> DataFrame:
    """Labels for findings whose format settles the question: 1 for known credential formats
    and named credentials with a digit, 0 for words in one case, also joined to a name; else NULL."""
    certain = F.col("finding").rlike("|".join(_CERTAIN)) | (F.col("before").rlike(_NAMED) & F.col("finding").rlike("[0-9]"))
    plain = F.col("finding").rlike(r"^[A-Z]?[a-z]+(?:[_-][a-z]+)*$|^[A-Z]+(?:[_-][A-Z]+)*$|^[-_=+/]+$")
    return found.withColumn("label", F.when(certain, 1.0).when(plain, 0.0))


def scored_findings(docs: DataFrame, label=format_labels) -> DataFrame:
    """All findings of ``docs`` with the forest's ``score`` from 0 to 1: ``doc_id, finding,
    before, score``.

    ``label`` adds a ``label`` to the findings whose truth is known, say from a review; by
    default the format tells.  The forest learns from at most MOST_LABELLED of each class,
    picked by hash.  If only one class is known, all findings get its label as their score."""
    found = stored(findings(docs))
    found = stored(label(measured(found, everyday_words(found))))
    known = found.where("label is not null")
    order = F.xxhash64("finding", "before")
    sample = [known.where(F.col("label") == k).orderBy(order, "finding", "before").limit(MOST_LABELLED) for k in (0.0, 1.0)]
    sample = stored(sample[0].unionAll(sample[1]))
    classes = [x["label"] for x in sample.select("label").distinct().collect()]
    if len(classes) < 2:
        return found.select("doc_id", "finding", "before", F.lit(classes[0] if classes else 0.0).alias("score"))
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=1).fit(vectors.transform(sample))
    judged = forest.transform(vectors.transform(found))
    return judged.select("doc_id", "finding", "before", vector_to_array("probability")[1].alias("score"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, without the findings that the forest takes for false ones:
    ``doc_id, finding, before, score``."""
    return scored_findings(read_table(spark, data_dir, "documents")).where(F.col("score") >= THRESHOLD)
