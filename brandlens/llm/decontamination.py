"""Find benchmark questions in a corpus, also with other numbers, names or units.

Words that a question could have swapped are marked with their type.  In the
template of a text only the marks remain of them, and windows of template words
are joined by hash.  Where a document holds most of a question's template, the
swapped words must follow one renaming; otherwise the two only look alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from brandlens.llm.common import stored, table

WINDOW = 8  # template words that must match in a row
COVERAGE = 0.6  # share of a question's windows that a document must hold
AGREEMENT = 0.95  # share of swapped words that must follow one renaming
LEAST_FIXED = 3  # words besides numbers that a question shorter than a window must have
NEAR = 8  # words by which parts of one copy may be shifted against each other

# Marks stand before a word and come from Unicode's private area.
NAME_MARK, NUMBER_MARK, UNIT_MARK, AFTER_MARKS = "\uE000", "\uE001", "\uE002", "\uE003"
MARKS = NAME_MARK + NUMBER_MARK + UNIT_MARK
# A capitalised word, unless it is one that often starts a sentence.
STARTERS = (
    "A|After|All|An|And|Are|As|At|Before|But|By|Can|Did|Do|Does|Each|Every|Find|For|From|Given|He|Her|His|How|I|If|In|Is|It|Its|Let|My|No|Not|Now|Of|On|Or|Our"
    "|She|So|Some|That|The|Their|Then|There|These|They|This|Those|To|Was|We|Were|What|When|Where|Which|While|Who|Whose|Why|Will|With|You|Your"
)
NAME = rf"(?<![\p{{L}}\p{{N}}'’])(?=\p{{Lu}}\p{{Ll}})(?!(?:{STARTERS})\b)"
NUMBER = r"(?<![\p{N}])(?=\p{N})"
UNIT = (
    r"(?<=\p{N} ?)(?=(?:mm|cm|m|km|inch|inches|foot|feet|yards?|miles?|mg|g|kg|ounces?|pounds?|ml|l|lit(?:re|er)s?|gallons?|seconds?|minutes?|hours?"
    r"|days?|weeks?|months?|years?|dollars?|euros?|cents?|degrees?|met(?:re|er)s?|mph|percent)\b)"
)


def marked_words(text: Column) -> Column:
    """Lower-case words of ``text``, those that can be swapped with a mark before them."""
    clean = F.translate(text, MARKS, "   ")
    marked = F.regexp_replace(clean, NAME, NAME_MARK)
    # Few texts hold a digit, and only a number has a unit.
    numbered = F.regexp_replace(F.regexp_replace(marked, UNIT, UNIT_MARK), NUMBER, NUMBER_MARK)
    marked = F.when(clean.rlike(r"\p{N}"), numbered).otherwise(marked)
    return F.filter(F.split(F.lower(marked), rf"[^\p{{L}}\p{{M}}\p{{N}}{MARKS}]+"), lambda w: w != "")


def windows(texts: DataFrame, width: int, numbered: bool = False) -> DataFrame:
    """Every run of ``width`` template words in ``texts`` (``id``, ``text``).

    Returns ``id``, ``at`` (its number), ``template`` (its hash), ``slots``
    (the marked words in it, null if there are none; if ``numbered``, each as
    ``word`` with ``n``, its place in the text) and ``windows`` (how many
    the text has).
    """
    split = texts.select("id", F.explode(F.array(marked_words(F.col("text")))).alias("words"))
    count = F.size("words") - (width - 1)
    template = F.transform("words", lambda w: F.when(w >= NAME_MARK, F.when(w < AFTER_MARKS, F.substring(w, 1, 1)).otherwise(w)).otherwise(w))
    both = split.where(count > 0).select("id", "words", count.alias("windows"), F.exists("words", lambda w: (w >= NAME_MARK) & (w < AFTER_MARKS)).alias("has_slots"), F.explode(F.array(template)).alias("template"))

    # Words are fetched one by one: slicing would copy the whole text for every window.
    def slots(i: Column) -> Column:
        def is_marked(n: Column) -> Column:
            return (F.get("words", n) >= NAME_MARK) & (F.get("words", n) < AFTER_MARKS)

        marked = F.filter(F.sequence(i - 1, i + width - 2), is_marked)
        return F.transform(marked, lambda n: F.struct(F.get("words", n).alias("word"), n.alias("n")) if numbered else F.get("words", n))

    each = F.transform(
        F.sequence(F.lit(1), F.col("windows")),
        lambda i: F.struct(
            (i - 1).alias("at"),
            F.xxhash64(*[F.get("template", i + k) for k in range(-1, width - 1)]).alias("template"),
            F.when(F.col("has_slots"), slots(i)).alias("slots"),
        ),
    )
    return both.select("id", "windows", F.inline(each))


def short_leaks(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """Pairs of a document and a question of fewer than ``width`` words that it holds, perhaps with other numbers (``id``, ``item``)."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    plain = F.transform(words, lambda w: F.when(w.rlike(r"^\p{N}"), NUMBER_MARK).otherwise(w))
    asked = benchmark.select(F.col("id").alias("item"), plain.alias("words")).where(F.size("words") < width)
    asked = asked.where(F.size(F.filter("words", lambda w: w != NUMBER_MARK)) >= LEAST_FIXED)
    lengths = sorted(r[0] for r in asked.select(F.size("words")).distinct().collect())
    if not lengths:
        nothing = StructType([StructField("id", docs.schema["id"].dataType), StructField("item", benchmark.schema["id"].dataType)])
        return docs.sparkSession.createDataFrame([], nothing)

    def run(words: str, start: Column, n: int) -> Column:
        return F.xxhash64(F.lit(n), *[F.get(words, start + k) for k in range(n)])

    def of(n: int) -> Column:
        starts = F.sequence(F.lit(0), F.size("words") - n)
        return F.when(F.size("words") >= n, F.transform(starts, lambda i: run("words", i, n))).otherwise(F.array().cast("array<bigint>"))

    by_length = [F.when(F.size("words") == n, run("words", F.lit(0), n)) for n in lengths]
    asked = asked.select("item", F.coalesce(*by_length).alias("run")).distinct()
    split = docs.select("id", F.explode(F.array(plain)).alias("words"))
    return split.select("id", F.explode(F.array_distinct(F.concat(*map(of, lengths)))).alias("run")).join(asked, "run").select("id", "item").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", width: int = WINDOW, coverage: float = COVERAGE, agreement: float = AGREEMENT) -> DataFrame:
    """Pairs of a document and a benchmark question that it holds.

    Returns ``key``, ``item``, ``coverage`` (share of the question's windows
    found in the document) and ``agreement`` (share of its swapped words that
    follow one renaming; 1 without any), both of its best copy there.
    Of questions with fewer than ``width`` words only the numbers may differ,
    and those of fewer than three other words say too little to be looked for.
    Null texts hold nothing.
    Rows with the same key count as one document, null included; repeated
    questions count once for each id.  Other columns are ignored.
    """
    questions = benchmark.select(F.col(item).alias("id"), F.col(text).alias("text")).distinct()
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    asked = windows(questions, width, numbered=True)
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    asked = stored(asked.select(F.col("id").alias("item"), F.col("at").alias("place"), "template", F.col("slots").alias("asked"), "windows").distinct(), "benchmark-windows")
    found = windows(texts, width).drop("windows")
    # A document may hold a question several times, with other words each.  So matches are judged by where the
    # question would start: at one word, and within a few words if some were put in or left out (in two
    # overlapping grids).  All matches together find copies that are further apart.
    start = (F.col("at") - F.col("place")).cast("long")
    starts = [F.lit(0), start, F.floor(start / NEAR), F.floor((start + NEAR // 2) / NEAR)]
    parts = F.array(*[F.struct(F.lit(kind).alias("kind"), value.cast("long").alias("start")) for kind, value in enumerate(starts)])
    hits = found.join(asked, "template").select("id", "item", "place", "windows", "slots", "asked", F.explode(parts).alias("part"))
    # One match for each window of a question is enough, however often a part repeats it.
    hits = hits.groupBy("id", "item", "part", "place", "windows").agg(F.first("slots").alias("slots"), F.first("asked").alias("asked"))
    hits = stored(hits, "benchmark-hits")
    covered = hits.groupBy("id", "item", "part").agg((F.count("*") / F.max("windows")).alias("coverage")).where(F.col("coverage") >= coverage)
    pairs = hits.where("size(asked) > 0").select("id", "item", "part", F.inline(F.arrays_zip("asked", "slots"))).distinct()
    # Each place in the question counts once, in however many windows it stands.
    pairs = pairs.groupBy("id", "item", "part", F.col("asked.word").alias("asked"), "slots").count()
    # One renaming: each word of the question always turns into the same word, and no two names into one.
    # Two numbers or units can well become the same.
    forth = pairs.groupBy("id", "item", "part", "asked").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
    back = pairs.where(F.col("asked").startswith(NAME_MARK)).groupBy("id", "item", "part", "slots").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
    agreed = forth.select("id", "item", "part", "most", "all").unionByName(back.select("id", "item", "part", "most", "all"))
    agreed = agreed.groupBy("id", "item", "part").agg((F.sum("most") / F.sum("all")).alias("agreement"))
    same = [covered["id"].eqNullSafe(agreed["id"]), covered["item"].eqNullSafe(agreed["item"]), covered["part"] == agreed["part"]]
    joined = covered.join(agreed, same, "left").select(covered["id"], covered["item"], "coverage", F.coalesce("agreement", F.lit(1.0)).alias("agreement"))
    short = short_leaks(texts, questions, width).select("id", "item", F.lit(1.0).alias("coverage"), F.lit(1.0).alias("agreement"))
    leaks = joined.where(F.col("agreement") >= agreement).select("id", "item", "coverage", "agreement").unionByName(short)
    leaks = leaks.groupBy("id", "item").agg(F.max(F.struct("coverage", "agreement")).alias("best"))
    return leaks.select(F.col("id").alias(key), F.col("item").alias(item), "best.coverage", "best.agreement")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
