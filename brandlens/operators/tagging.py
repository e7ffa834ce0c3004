"""Tagging collected web text with the registered companies it mentions.

A document mentions a company when its lower-cased text contains the
company's name key (trimmed, lower-cased name) with neither a letter nor a
digit directly before or after.  Each name is joined with the documents that
hold its anchor: the word that it shares with the fewest other names or, for a
name without letters and digits, its first character.  Only these pairs are
searched for the whole name, so neither the registry nor the documents have to
fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandlens.functions.text import name_key

WORD = r"[\p{L}\p{N}]+"


def _name_pattern(key: Column) -> Column:
    """A regular expression for the name as it stands, not within a longer word."""
    quoted = F.replace(key, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    return F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), quoted, F.lit(r"\E(?![\p{L}\p{N}])"))


def _anchored_names(customers: DataFrame) -> DataFrame:
    """Every ``name_key`` with its ``anchor``; words that many names share, such as "the", are common in texts too."""
    keys = customers.select(name_key(F.col("name")).alias("name_key")).where("name_key IS NOT NULL AND name_key != ''").distinct()
    words = F.array_distinct(F.regexp_extract_all("name_key", F.lit(WORD), F.lit(0)))
    words = F.when(F.size(words) > 0, words).otherwise(F.array(F.substring("name_key", 1, 1)))
    words = keys.select("name_key", F.explode(words).alias("anchor"))
    shared = words.groupBy("anchor").agg(F.count("*").alias("names"))
    rarest = F.min_by("anchor", F.struct("names", -F.length("anchor"), "anchor"))
    return words.join(shared, "anchor").groupBy("name_key").agg(rarest.alias("anchor"))


def _with_likely_names(documents: DataFrame, customers: DataFrame, text: str) -> DataFrame:
    """``doc_id``, ``body`` and ``name_key`` for every document that holds the anchor of a name."""
    bodies = documents.where(F.col(text).isNotNull()).select("doc_id", F.col(text).alias("body"))
    lowered = bodies.select("doc_id", F.lower("body").alias("body"))
    words = F.regexp_extract_all("body", F.lit(WORD), F.lit(0))
    others = F.split(F.regexp_replace("body", WORD, ""), "")
    anchors = lowered.select("doc_id", F.explode(F.array_union(words, others)).alias("anchor"))
    pairs = anchors.join(_anchored_names(customers), "anchor").select("doc_id", "name_key").distinct()
    return bodies.join(pairs, "doc_id")


def tag_company_mentions(documents: DataFrame, customers: DataFrame, text: str = "text") -> DataFrame:
    """Rows ``doc_id, name_key, occurrences`` for every registered name a document mentions."""
    found = F.regexp_count(F.lower("body"), _name_pattern(F.col("name_key")))
    counted = _with_likely_names(documents, customers, text).select("doc_id", "name_key", found.alias("n"))
    return counted.where("n > 0").groupBy("doc_id", "name_key").agg(F.sum("n").alias("occurrences"))


def lines_naming_companies(documents: DataFrame, customers: DataFrame, text: str = "text") -> DataFrame:
    """Rows ``doc_id, name_key, line`` for every line of a document and every registered name in it.

    A line counts once for a name, however often it holds it; equal lines at
    different places are rows of their own.
    """
    lines = F.filter(F.split("body", "\n"), lambda line: F.regexp_like(F.lower(line), _name_pattern(F.col("name_key"))))
    return _with_likely_names(documents, customers, text).select("doc_id", "name_key", F.explode(lines).alias("line"))
