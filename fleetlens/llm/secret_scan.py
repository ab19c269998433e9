"""Finding secrets in texts, with a random forest that sorts out false alarms.

Every run of sixteen or more letters, digits and ``+ / _ -`` in a word is a
candidate, and so is the whole value, of any length, that follows a credential name
and ``=`` or ``:``; it ends at white space. The forest looks at its length, how often the kind of character
changes, its digits and capitals, how much of it the collection's frequent words
cover, whether it looks like a path, and the words next to it.

It learns from labelled findings. ``label_findings`` labels those that need no
judgement: a mix of letters and digits assigned to a credential name, if long or
in quotes, or an access key id with a known prefix, is a secret; a run of letters only or digits
only is none. Everything else is left to the forest. It is fitted on at most
``TRAINING_ROWS`` findings of either label, taken by a hash of the finding; the
scan covers all texts. Without findings of both labels there is nothing to learn,
and the labels alone decide.

Null texts have no candidates. Rows that repeat a document id are scanned each.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import let, words, written
from fleetlens.operators.joins import bounded_broadcast

CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
NAME = r"(?i)(token|secret|passw(or)?d|pwd|api.?key|access.?key|credentials?)"
CREDENTIAL = NAME + r"[^\p{L}\p{N}]*$"
ASSIGNMENT = NAME + r"[\"'`\]]*\s*[:=]+>?\s*"
VALUE = ASSIGNMENT + r"([^\s:=]\S*)$"
KEY_ID = r"^(AKIA|ASIA)[A-Z0-9]{16}$"
CHANGE = r"(?<=\d)(?=\D)|(?<=\D)(?=\d)|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"
DICTIONARY_WORDS = 500
TRAINING_ROWS = 10_000
TREES = 20
MASK = "[secret]"
FEATURES = ["length", "changes", "digits", "capitals", "covered", "path", "assigned", "near_credential", "near_words"]


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``word`` (its number in the text), ``candidate``, ``before`` and ``after``."""
    def assigned(found: Column, i: Column) -> Column:
        """The value that word ``i`` assigns to a credential name, without its quotes; empty if there is none."""
        at = lambda j: F.coalesce(F.get(found, j), F.lit(""))
        value = F.regexp_extract(F.concat_ws(" ", at(i - 2), at(i - 1), at(i)), VALUE, 3)
        return F.when(value.rlike("^[\"'`]"), F.regexp_extract(value, r"^([\"'`])(.*?)(\1|$)", 2)).otherwise(
            F.regexp_replace(value, r"[\"'`,;.)}\]]+$", ""))

    def long_words(found: Column, assigns: Column) -> Column:
        at = lambda i: F.coalesce(F.get(found, i), F.lit(""))
        numbers = F.filter(F.transform(found, lambda w, i: F.when((F.length(w) >= 16) | (assigns & (assigned(found, i) != "")), i)), lambda i: i.isNotNull())
        return F.transform(numbers, lambda i: F.struct(
            i.alias("word"), at(i).alias("whole"), F.when(assigns, assigned(found, i)).otherwise("").alias("value"),
            F.concat_ws(" ", at(i - 2), at(i - 1)).alias("left"), at(i + 1).alias("after")))

    found = (docs.select(key, F.explode_outer(let(
        F.struct(words(F.col(text)).alias("words"), F.col(text).rlike(ASSIGNMENT).alias("assigns")),
        lambda t: long_words(t["words"], t["assigns"]))).alias("f")).where(F.col("f").isNotNull())
             .select(key, "f.*"))
    return (found.withColumn("candidate", F.explode(F.array_union(
        F.regexp_extract_all("whole", F.lit(CANDIDATE), F.lit(0)), F.when(F.col("value") != "", F.array("value")).otherwise(F.array().cast("array<string>")))))
            .select(key, "word", "candidate", F.concat_ws(" ", "left", F.call_function("substring_index", F.col("whole"), F.col("candidate"), F.lit(1))).alias("before"), "after"))


def frequent_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent lower-case words of four letters or more, at most ``DICTIONARY_WORDS``."""
    counted = docs.select(F.explode(words(F.col(text))).alias("w")).groupBy("w").count()
    return [r.w for r in counted.where(F.col("w").rlike("^[a-z]{4,}$")).orderBy(F.desc("count"), "w").limit(DICTIONARY_WORDS).collect()]


def describe(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the forest's features."""
    value, size = F.col("candidate"), F.length("candidate")
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / size
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    flag = lambda test: test.cast("double")
    return found.withColumns({
        "length": size.cast("double"), "changes": (F.size(F.split(value, CHANGE)) - 1) / size, "digits": share(r"\D"),
        "capitals": share("[^A-Z]"), "covered": 1 - F.length(F.regexp_replace(F.lower(value), known, "")) / size,
        "path": flag(value.contains("/") | F.col("before").rlike(r"(://|[/\\])\S*$")),
        "assigned": flag(F.col("before").rlike(r"[=:]\s*[\"']?$")), "near_credential": flag(F.col("before").rlike(CREDENTIAL)),
        "near_words": flag(F.col("before").rlike(r"^[\p{L} ]+$")) + flag(F.col("after").rlike(r"^\p{L}+[.,]?$"))})


def label_findings(found: DataFrame) -> DataFrame:
    """``found`` with ``secret``: 1, 0, or null where the case is open."""
    value = F.col("candidate")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    whole = value.rlike(CANDIDATE) | F.col("before").rlike("[\"'`]$")
    return found.withColumn("secret", F.when(value.rlike(KEY_ID) | (mixed & whole & F.col("before").rlike(CREDENTIAL)), 1.0).when(~mixed, 0.0))


def scan(docs: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The findings that the forest takes for secrets: ``key``, ``word``, ``candidate`` and ``probability``.

    ``labelled`` has ``candidate``, ``before``, ``after`` and ``secret`` (1 or 0);
    by default the clear cases among the findings themselves.
    """
    dictionary = frequent_words(docs, text)
    found = written(label_findings(describe(find_candidates(docs, key, text), dictionary)), "findings")
    known = found if labelled is None else describe(labelled, dictionary)
    some = lambda label: (known.where(F.col("secret") == label).select(*FEATURES, "secret", "candidate", "before")
                          .orderBy(F.xxhash64("candidate", "before")).limit(TRAINING_ROWS))
    sample = written(some(0.0).unionAll(some(1.0)).drop("candidate", "before"), "labelled-findings")
    if sample.select("secret").distinct().count() < 2:
        return found.where("secret = 1").select(key, "word", "candidate", F.lit(1.0).alias("probability"))
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="secret", numTrees=TREES, maxDepth=6, seed=7).fit(gather.transform(sample.coalesce(1)))
    judged = forest.transform(gather.transform(found.drop("probability")))
    return (judged.withColumn("probability", vector_to_array("probability")[1]).where("probability > 0.5")
            .select(key, "word", "candidate", "probability"))


def mask_secrets(docs: DataFrame, secrets: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; short ones only where they are not part of a longer word."""
    alone = lambda s: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    # Findings are few next to the texts, which then need no shuffle.
    by_doc = bounded_broadcast(written(
        secrets.groupBy(F.col(key).alias("_key")).agg(F.collect_set("candidate").alias("_secrets")), "secrets-by-document"))
    longest_first = F.transform(F.reverse(F.array_sort(F.transform(
        "_secrets", lambda s: F.struct(F.length(s).alias("n"), s.alias("s"))))), lambda x: x["s"])
    masked: Column = F.aggregate(longest_first, F.col(text), lambda t, s: F.when(
        F.length(s) >= 16, F.replace(t, s, F.lit(MASK))).otherwise(F.regexp_replace(t, alone(s), F.lit(MASK))))
    return (docs.join(by_doc, F.col(key) == F.col("_key"), "left")
            .withColumn(text, F.when(F.col("_secrets").isNull(), F.col(text)).otherwise(masked)).drop("_key", "_secrets"))
