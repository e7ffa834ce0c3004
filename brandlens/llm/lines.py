"""Remove passages of several lines that a corpus holds more than once.

Texts are cut into chunks of lines where their own content says so, so a copied
passage is cut alike whatever stands around it.  Chunks that the corpus holds
more than once point to their first copy.  Neighbouring chunks that point to
the same stretch of one earlier document form a passage, and a passage is
removed once its bytes equal those of that copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from brandlens.llm.common import marks, split_by_marks, stored, table

LONG_LINE = 50  # words from which a line is a passage of its own
LEAST_WORDS = 20  # shorter passages are too common to be copies
FULL_LINE = 4  # words from which a line always ends a chunk
SHORT_LINES = 2  # of shorter lines, one in so many does
LINE_START = r"(?<=\n)(?=[^\S\n]*\S)"
LINES = 1 << 31  # more than any text has


def _words(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1


def split_lines(text: Column) -> Column:
    """The lines of ``text``, each with its line break and the blank lines after it; joined, they give the text again."""
    return F.split(text, LINE_START)


def _trimmed_lines(text: Column) -> Column:
    """The lines without their ends, as the last line of a text has no line break wherever its copies stand."""
    return F.transform(split_lines(text), lambda line: F.rtrim(line, F.lit(" \t\r\n")))


def _part(values: Column | str, first: Column, last: Column) -> Column:
    """The values from ``first`` to ``last``.  Unlike ``slice``, this doesn't copy all values each time."""
    return F.transform(F.sequence(first, last), lambda i: F.get(values, i))


def chunks(texts: DataFrame) -> DataFrame:
    """The chunks of lines in ``texts`` (``key``, ``content``, ``number``, ``body``).

    A rolling hash over the hashes of two lines chooses the short lines that
    end a chunk; full lines always do.  The line that ends a chunk also starts
    the next one, so a chunk depends on no line outside it.  A long line and a
    whole text are chunks too.  Returns ``key``, ``content``, ``place`` (of
    the first line in the corpus, as one number), ``n`` (the first line in its
    text), ``words`` (of each line) and ``digest``.
    """
    # Exploding an array of one keeps Spark from splitting the text again for each use.
    split = texts.select("key", "content", "number", F.explode(F.array(_trimmed_lines(F.col("body")))).alias("lines"))
    counted = F.struct(F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"), F.transform("lines", _words).alias("words"))
    split = split.select("key", "content", "number", F.inline(F.array(counted)))
    everywhere = F.sequence(F.lit(0), F.size("hashes") - 1)

    def ends(i: Column) -> Column:
        rolling = F.get("hashes", i).bitwiseXOR(F.shiftleft(F.coalesce(F.get("hashes", i - 1), F.lit(0)), 1))
        return (F.get("words", i) >= FULL_LINE) | (F.pmod(rolling, F.lit(SHORT_LINES)) == 0)

    split = split.select("key", "content", "number", "hashes", "words", F.explode(F.array(F.filter(everywhere, ends))).alias("ends"))

    def chunk(first: Column, last: Column) -> Column:
        return F.struct(first.alias("n"), _part("words", first, last).alias("words"), F.xxhash64(_part("hashes", first, last)).alias("digest"))

    between = F.transform(F.slice("ends", 2, F.greatest(F.size("ends"), F.lit(1))), lambda last, j: chunk(F.get("ends", j), last))
    long = F.transform(F.filter("ends", lambda i: F.get("words", i) >= LONG_LINE), lambda i: chunk(i, i))
    # Two full lines are a chunk already.
    whole = F.filter(F.array(chunk(F.lit(0), F.size("hashes") - 1)), lambda _: (F.size("hashes") > 2) | (F.size("ends") < 2))
    found = split.select("key", "content", "number", F.inline(F.concat(between, long, whole)))
    return found.select("key", "content", _place(F.col("number"), F.col("n")).alias("place"), "n", "words", "digest")


def _place(number: Column, line: Column) -> Column:
    return number * F.lit(LINES).cast("decimal(11,0)") + line


def _runs(lines: DataFrame) -> DataFrame:
    """Lines that follow one another in a text and in their first copy, as one row where they make a passage."""
    in_order = Window.partitionBy("key", "content", "shift").orderBy("line")
    runs = lines.withColumn("run", F.col("line") - F.row_number().over(in_order)).groupBy("key", "content", "shift", "run")
    found = runs.agg(F.min("line").alias("first"), F.max("line").alias("last"), F.min("place").alias("place"), F.sort_array(F.collect_list(F.struct("line", "words"))).alias("lines"))
    words = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["words"])
    return found.where((words >= LEAST_WORDS) & ((F.col("first") < F.col("last")) | (words >= LONG_LINE))).drop("run")


def _passages(found: DataFrame) -> DataFrame:
    """The passages to remove: ``key``, ``content``, ``first`` and ``last`` line, ``place`` and ``shift`` (back to the first copy)."""
    repeated = found.groupBy("digest").agg(F.count("*").alias("copies"), F.min("place").alias("kept")).where("copies > 1")
    copies = found.join(repeated.select("digest", "kept"), "digest").withColumn("shift", F.col("place") - F.col("kept"))
    # A copy that overlaps the first one is part of it.
    copies = copies.where(F.col("shift") >= F.size("words"))
    lines = copies.select("key", "content", "shift", "n", "place", F.posexplode("words").alias("i", "words"))
    lines = lines.groupBy("key", "content", "shift", (F.col("n") + F.col("i")).alias("line")).agg(F.first("words").alias("words"), F.first(F.col("place") + F.col("i")).alias("place"))
    runs = _runs(lines)

    # A line in several passages goes with the longest one, and stays if several documents hold such a one.
    source = F.floor((F.col("place") - F.col("shift")) / F.lit(LINES))
    each = runs.select("key", "content", "shift", "place", "first", F.size("lines").alias("width"), source.alias("source"), F.inline("lines"))
    of_line = Window.partitionBy("key", "content", "line")
    each = each.withColumn("widest", F.max("width").over(of_line)).where("width = widest")
    each = each.withColumn("sources", F.max("source").over(of_line) - F.min("source").over(of_line)).where("sources = 0")
    # Text that repeats itself gives many overlapping passages; these lie side by side.
    turn = F.row_number().over(of_line.orderBy(F.pmod("first", "width"), "shift"))
    each = each.withColumn("turn", turn).where("turn = 1").withColumn("place", F.col("place") + F.col("line") - F.col("first"))
    each = stored(each.select("key", "content", "shift", "line", "words", "place"), "repeated-lines")
    # The copies that removed passages point to stay whole.
    needed = each.select((F.col("place") - F.col("shift")).alias("needed")).distinct()
    return _runs(each.join(needed, each["place"] == needed["needed"], "left_anti")).drop("lines")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", keep_emptied: bool = True) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; all rows and columns stay.

    A passage is a run of two or more lines and 20 or more words, or one line
    of 50 or more words; blank lines don't count.  It goes if one document
    with a smaller key (for keys that aren't whole numbers: a smaller hash), or
    the same one further up, holds all of it; that copy stays whole.  Lines
    that stand in two equally long passages from different documents stay.
    Documents without a key come after all others, by their text.  A null text
    stays null, and an all-repeated one becomes empty, or its row goes without
    ``keep_emptied``.  Rows that agree in key and text are one document and
    stay alike.
    """
    number = F.col(key).cast("decimal(20,0)") if isinstance(docs.schema[key].dataType, IntegralType) else F.xxhash64(key).cast("decimal(20,0)")
    body = F.col(text).cast("string")
    content = F.xxhash64(body)
    unkeyed = F.lit(str(1 << 63)).cast("decimal(20,0)") + F.pmod(content, F.lit(1 << 62))
    number = F.when(F.col(key).isNull(), unkeyed).otherwise(number).cast("decimal(20,0)")
    texts = docs.select(F.col(key).alias("key"), content.alias("content"), number.alias("number"), body.alias("body"))
    passages = stored(_passages(stored(chunks(texts.where("body IS NOT NULL")), "line-chunks")), "repeated-passages")

    # The bytes of the first copies, to compare with.
    source, width = F.col("place") - F.col("shift"), F.col("last") - F.col("first") + 1
    pointed = passages.select("key", "content", "first", width.alias("width"), source.alias("source"))
    document = F.floor(F.col("source") / F.lit(LINES)).cast("decimal(20,0)")
    wanted = pointed.select(document.alias("wanted"), "source", "width").distinct()
    wanted = wanted.groupBy("wanted").agg(F.collect_list(F.struct("source", "width")).alias("stretches"))
    sources, _ = split_by_marks(texts, F.xxhash64("number"), marks(wanted, F.xxhash64("wanted")))
    held = sources.join(wanted, sources["number"] == wanted["wanted"]).select("number", "stretches", F.explode(F.array(_trimmed_lines(F.col("body")))).alias("lines"))

    def copy(stretch: Column) -> Column:
        line = (stretch["source"] - _place(F.col("number"), F.lit(0))).cast("int")
        return F.struct(stretch["source"].alias("source"), stretch["width"].alias("width"), _part("lines", line, line + stretch["width"] - 1).alias("copy"))

    held = held.select(F.inline(F.transform("stretches", copy))).distinct()
    removed = pointed.join(held, ["source", "width"]).groupBy("key", "content").agg(F.collect_list(F.struct("first", "width", "copy")).alias("passages"))
    # Written here, so that the texts sent for the first copies are off the disks before those to cut are sent.
    removed = stored(removed, "removed-passages")

    own = docs[text].cast("string")
    to_cut, whole = split_by_marks(docs, F.xxhash64(docs[key], F.xxhash64(own)), marks(removed, F.xxhash64("key", "content")))
    joined = to_cut.join(removed, docs[key].eqNullSafe(removed["key"]) & (F.xxhash64(own) == removed["content"]), "left")
    equal = _let(_trimmed_lines(own), lambda lines: F.filter(removed["passages"], lambda p: _part(lines, p["first"], p["first"] + p["width"] - 1) == p["copy"]))

    def without(parts: Column, passages: Column) -> Column:
        gone = F.flatten(F.transform(passages, lambda p: F.sequence(p["first"], p["first"] + p["width"] - 1)))
        left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), gone)
        return F.array_join(F.transform(left, lambda n: F.get(parts, n)), "")

    rest = _let(split_lines(own), lambda parts: without(parts, equal))
    new_text = F.when(removed["passages"].isNull(), docs[text]).otherwise(F.regexp_replace(rest, r"\n+\z", ""))
    if not keep_emptied:
        joined = joined.where(removed["passages"].isNull() | (F.trim(F.replace(rest, F.lit("\n"), F.lit(""))) != ""))
    return joined.select(*[new_text.alias(c) if c == text else docs[c] for c in docs.columns]).unionAll(whole)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    return without_repeats(table(spark, tables_dir, "documents"))
