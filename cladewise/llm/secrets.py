"""Secrets in texts: pattern candidates, filtered by a random forest inside the JVM."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cladewise.llm.words import BLANKS, whole_text

#: A run of characters that keys and tokens are made of.
RUN = r"[A-Za-z0-9+/_\-]{16,}={0,2}"

#: A name that says a secret follows, up to where the value or its opening quote begins.
ASSIGNMENT = (
    r"(?i:password|passwd|passphrase|pwd|secret|token|credential|key)(?:s|[0-9]{1,4})?(?:[_.\-]\w{1,30}|[A-Z][a-z]\w{0,30}){0,3}"
    r"[\"'`\]]{0,2}[ \t]*(?:=>|:=|={1,3}|:)[ \t]*"
)
#: The value: all between quotes on one line, or up to the next blank without a closing comma or semicolon.
#: In `keys: token: x` the value is x.
ASSIGNED = ASSIGNMENT + rf"(?![\"']?[\w.\-]{{0,40}}?{ASSIGNMENT})" + r"""(?:"([^\r\n]+?)(?<!\\)"|'([^\r\n]+?)(?<!\\)'|["']?([^\s"']\S*?)(?=["',;]*(?:\s|$)))"""
#: Characters around an assigned value in which its neighbouring words are looked for.
NEAR = 300

#: Forms that only keys of well-known services have.
KNOWN = (
    r"(?i)^(?:(?:AKIA|ASIA)[0-9A-Z]{16}$|gh[opsur]_[0-9A-Z]{30}|github_pat_[0-9A-Z]{20}|glpat-[0-9A-Z_\-]{20}|xox[abeprs]-[0-9]{8}"
    r"|[rs]k_(?:live|test)_[0-9A-Z]{16}|AIza[0-9A-Z_\-]{35}$|npm_[0-9A-Z]{36}$)"
)

#: Words that people put into names, paths and placeholders, and keys hardly ever contain.
DICTIONARY = (
    "abcdef account address admin alpha article asset beta build class client color common config content country data date "
    "default demo document domain dummy enter environ example false field file font format function global group hello home image index "
    "input label language layout license list local logo main master menu message method model module none null number object option "
    "order output package page picture placeholder prod product project public query release report request required reset response sample "
    "script section server service session simple static status string style system table template test text title true type "
    "update upload user value version video view widget window world xxxx your 0000 1234"
).split()

#: Neighbouring words that go with a secret, and those that go with a harmless number or hash.
TELLING = "password|passwd|passphrase|pwd|secret|token|api.?key|access.?key|auth|bearer|credential|private"
HARMLESS = "commit|revision|sha-?\\d|md5|hash|checksum|digest|etag|uuid|guid|order|invoice|phone|card|isbn|serial|build"

FEATURES = ["size", "transitions", "digits", "capitals", "dictionary", "path", "test_file", "telling", "harmless", "assigned", "signs"]


def assigned_values(texts: DataFrame) -> DataFrame:
    """The whole value behind every telling assignment, whatever its length and characters.

    `texts` has `id`, `path` and `text`. Returns the columns of `candidates`, without the values that
    are runs and so found as such.
    """
    # Each part reaches from the end of the last value to the end of the next. \G stops the search behind the last one.
    parts = F.regexp_extract_all("text", F.lit(r"\G(?s:.*?)" + ASSIGNED), F.lit(0))
    cut = texts.withColumn("parts", parts).filter(F.size("parts") > 0).withColumn("sizes", F.transform("parts", F.length))
    placed = cut.select("id", "path", "text", "sizes", F.posexplode("parts").alias("i", "part"))
    value = F.concat(*(F.regexp_extract("part", ASSIGNED, group) for group in (1, 2, 3)))
    end = F.aggregate(F.slice("sizes", 1, F.col("i") + 1), F.lit(0), lambda total, size: total + size)
    # A part ends with its value, or with the quote that closes it.
    quoted = F.when(F.regexp_extract("part", ASSIGNED, 3) == "", 1).otherwise(0)
    found = placed.withColumn("value", value).withColumn("start", end - quoted - F.length("value"))
    left = F.split(F.col("text").substr(F.greatest(F.col("start") - NEAR, F.lit(0)) + 1, F.least("start", F.lit(NEAR))), f"{BLANKS}+")
    right = F.col("text").substr(F.col("start") + F.length("value") + 1, F.lit(NEAR))
    return found.filter(~(F.col("value").rlike(f"^{RUN}$") & F.col("value").rlike("[0-9]"))).select(
        "id",
        F.col("start").cast("long").alias("start"),
        "value",
        F.array_join(F.slice(left, F.greatest(F.size(left) - 2, F.lit(1)), 3), " ").alias("before"),
        F.regexp_extract(right, r"^\S*\s+(\S+)", 1).alias("after"),
        "path",
    )


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Every run of 16 or more key characters with a digit, and every value assigned to a telling name.

    Returns `id`, `start` (characters before it), `value`, `before` (the two words before and what
    stands in front of it in its own word), `after` and `path`. Equal runs within one word count once.
    An assigned value counts as a whole, also if runs are found within it.
    """
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    texts = docs.select(F.col(id_col).alias("id"), path.alias("path"), whole_text(text_col).alias("text"))
    words = texts.select("id", "path", F.split("text", BLANKS).alias("words"))
    near = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    # The condition looks at one word at a time; it must not reach back into the array.
    numbered = F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("i")))
    found = F.filter(numbered, lambda at: at["word"].rlike("[0-9]") & at["word"].rlike(RUN))
    placed = words.select("id", "path", "words", F.explode(found).alias("at")).select(
        "id",
        "path",
        "at.word",
        F.concat_ws(" ", near(F.col("at.i") - 2), near(F.col("at.i") - 1)).alias("left"),
        near(F.col("at.i") + 1).alias("after"),
        # Words are one character apart.
        F.when(F.col("at.i") == 0, 0).otherwise(F.length(F.array_join(F.slice("words", 1, F.col("at.i")), " ")) + 1).alias("offset"),
    )
    runs = placed.select("*", F.explode(F.array_distinct(F.regexp_extract_all("word", F.lit(f"({RUN})"), F.lit(1)))).alias("value"))
    inside = F.instr(F.col("word"), F.col("value")) - 1
    numbered_runs = runs.filter(F.col("value").rlike("[0-9]")).select(
        "id",
        (F.col("offset") + inside).cast("long").alias("start"),
        "value",
        F.concat_ws(" ", "left", F.substring(F.col("word"), F.lit(1), inside)).alias("before"),
        "after",
        "path",
    )
    return numbered_runs.unionAll(assigned_values(texts))


def with_features(found: DataFrame) -> DataFrame:
    """Add the numbers that the forest reads."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    around = F.lower(F.concat_ws(" ", "before", "after"))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    numbers: dict[str, Column] = {
        "size": size.cast("double"),
        "transitions": share("(?<=[a-z])(?![a-z])|(?<=[A-Z])(?![A-Z])|(?<=[0-9])(?![0-9])"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")) / size,
        "path": F.regexp_count(F.concat("before", F.lit(" "), value), F.lit("/")).cast("double"),
        "test_file": flag(F.lower("path").rlike("test|example|sample|fixture|mock|docs?/")),
        "telling": flag(around.rlike(TELLING)),
        "harmless": flag(around.rlike(HARMLESS)),
        "assigned": flag(F.col("before").rlike(r"[=:]\s*[\"']?$")),
        "signs": share(r"[^\p{L}0-9]"),
    }
    return found.withColumns(numbers)


def train_secret_filter(labelled: DataFrame, trees: int = 20, depth: int = 6, most_rows: int = 20000) -> PipelineModel:
    """Fit the forest on labelled findings, at most `most_rows` of them.

    `labelled` has the columns of `candidates` and `label` (1 for a secret, 0 for a false positive).
    Rows with a null label are ignored.
    """
    rows = with_features(labelled).filter(F.col("label").isNotNull()).select(*FEATURES, F.col("label").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows.limit(most_rows))


def scan_secrets(
    docs: DataFrame, model: PipelineModel, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None
) -> DataFrame:
    """All candidates in the whole texts, each with the forest's verdict.

    Null and empty texts have no candidates. Repeated rows repeat their findings, and a null id is
    carried along. Other columns are not kept.

    Returns the id, `start`, `value`, `before`, `after`, `score` and `is_secret` (score of at least
    `threshold`).
    """
    scored = model.transform(with_features(candidates(docs, id_col, text_col, path_col)))
    return scored.select(
        F.col("id").alias(id_col), "start", "value", "before", "after", vector_to_array("probability")[1].alias("score")
    ).withColumn("is_secret", F.col("score") >= threshold)
