"""What people say about a company, and where: counts per subject and per source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandlens.functions.labels import LABELS
from brandlens.functions.text import name_key, tokens
from brandlens.operators.reports import with_subject
from brandlens.operators.sentiment import Lexicon


def _label_counts(sentiment: str = "sentiment") -> list[Column]:
    return [F.count_if(F.col(sentiment) == label).alias(label) for label in LABELS]


def _plain_words(text: Column, lexicon: Lexicon) -> Column:
    """The words of ``text``, with a null in place of every lexicon term."""
    words = tokens(text)
    terms = [entry[0] for entry in lexicon.entries]
    return F.transform(words, lambda word: F.when(~word.isin(terms), word)) if terms else words


def subject_reactions(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Label counts and first time of every subject named in a company's stored mentions.

    ``rows`` are stored mentions; those with a null in any column are left
    out.  A subject is a word, or two neighbouring words, that say nothing
    about sentiment themselves.  A mention counts once for each subject.
    """
    whole = rows.dropna().select("company", "sentiment", "event_time", _plain_words(F.col("tweet"), lexicon).alias("words"))
    # Joining with a null gives null, so no pair spans a lexicon term.
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda word, following: F.concat(word, F.lit(" "), following))
    subjects = F.array_distinct(F.array_compact(F.concat("words", pairs)))
    named = whole.select("company", "sentiment", "event_time", F.explode(subjects).alias("subject"))
    return named.groupBy("company", "subject").agg(*_label_counts(), F.min("event_time").alias("first_time"))


def source_reports(feed: DataFrame, web: DataFrame, contacts: DataFrame) -> DataFrame:
    """One addressed report per contact whose company is mentioned, with label counts per source.

    ``feed`` holds labelled mentions (``source``, ``company``, ``sentiment``)
    and matches names exactly; ``web`` holds labelled lines of web text
    (``name_key``, ``sentiment``) and matches any spelling of a name.
    ``contacts`` has one row per ``name``.  Mentions are counted before they
    meet the contacts, so a busy company is no larger than any other there.
    """
    people = contacts.select(F.col("name").alias("company"), F.col("email").alias("recipient"))
    said = feed.groupBy("company", "source").agg(*_label_counts())
    written = web.groupBy("name_key").agg(*_label_counts()).withColumn("source", F.lit("web"))
    counted = people.join(said, "company").unionByName(
        people.withColumn("name_key", name_key(F.col("company"))).join(written, "name_key").drop("name_key")
    )
    sources = F.sort_array(F.collect_list(F.struct("source", *LABELS))).alias("sources")
    return with_subject(counted.groupBy("company", "recipient").agg(sources)).select("company", "recipient", "subject", "sources")
