"""Lexicon-driven sentiment scoring as column expressions.

Two scorers share one tokeniser and one lexicon table
(``term, kind, valence, polarity, intensity``):

* ``valence_scores`` - rule-based valence shares ``neg, neu, pos`` and a
  normalised ``compound`` score, with capitals, boosters and dampeners,
  negation, a contrast word and punctuation emphasis.  The live classifier
  labels a mention by its largest share (``dominant_label``).
* ``polarity_score`` - the mean polarity of the matched words, with
  intensifiers and negators applied; its sign gives ``polarity_label``.

The lexicon becomes a map literal in the plan, so scoring is narrow: no
shuffle, no Python worker, and it runs unchanged on a stream.  Its size is
checked before it is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandlens.functions.labels import dominant_label, polarity_label
from brandlens.functions.text import tokens

# Rule constants of the valence scorer.
CAPS_BOOST = 0.733  # an all-capitals word in mixed-case text
BOOSTER_DISTANCE_SCALE = (1.0, 0.95, 0.9)  # booster 1, 2 or 3 tokens back
NEGATION_SCALE = -0.74  # per negator among the three preceding tokens
BEFORE_CONTRAST = 0.5  # words before the first contrast word
AFTER_CONTRAST = 1.5  # words after it
EXCLAIM_STEP, EXCLAIM_MAX = 0.292, 4
QUESTION_STEP, QUESTION_MANY = 0.18, 0.96
COMPOUND_ALPHA = 15.0

# Rule constants of the polarity scorer.
POLARITY_NEGATION = -0.5

MAX_LEXICON_TERMS = 200_000

INTENSIFIER_KINDS = ("booster", "dampener")

# Kind codes of tokens inside the valence scorer.
WORD, INTENSIFIER, NEGATOR, CONTRAST = 1, 2, 3, 4


@dataclass(frozen=True)
class Lexicon:
    """A sentiment vocabulary held as a map column ``term -> struct``."""

    entries: tuple[tuple[str, str, float | None, float | None, float | None], ...]

    @classmethod
    def from_table(cls, table: DataFrame, max_terms: int = MAX_LEXICON_TERMS) -> "Lexicon":
        """Collect a lexicon table after checking that it is vocabulary-sized."""
        rows = table.select("term", "kind", "valence", "polarity", "intensity").limit(max_terms + 1).collect()
        if len(rows) > max_terms:
            raise ValueError(f"lexicon has more than {max_terms} terms; split it or raise max_terms")
        return cls(tuple((r.term.lower(), r.kind, r.valence, r.polarity, r.intensity) for r in rows if r.term))

    def _sql_number(self, v) -> str:
        return "CAST(NULL AS DOUBLE)" if v is None else f"{float(v)!r}D"

    def map_sql(self) -> str:
        """SQL map literal ``term -> struct(kind, valence, polarity, intensity)``."""
        if not self.entries:
            return "map_from_arrays(array(), array())"
        entries = ", ".join(
            f"{_sql_string(term)}, named_struct('kind', {_sql_string(kind)}, 'valence', {self._sql_number(valence)}, "
            f"'polarity', {self._sql_number(polarity)}, 'intensity', {self._sql_number(intensity)})"
            for term, kind, valence, polarity, intensity in self.entries
        )
        return f"map({entries})"

    def terms_sql(self) -> str:
        return ", ".join(_sql_string(e[0]) for e in self.entries)

    def as_map(self) -> Column:
        return F.expr(self.map_sql())


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _lookup(lexicon: Lexicon, toks: str) -> Column:
    """Lexicon entry of every token in array column ``toks`` (null when absent).

    Membership is tested first against a hash set of the terms, so only
    tokens that are terms pay for the map lookup.  The whole lookup is one
    SQL expression, parsed once.
    """
    if not lexicon.entries:
        return F.transform(F.col(toks), lambda t: F.lit(None).cast("struct<kind:string,valence:double,polarity:double,intensity:double>"))
    return F.expr(f"transform(`{toks}`, t -> IF(t IN ({lexicon.terms_sql()}), try_element_at({lexicon.map_sql()}, t), NULL))")


def _is_kind(entry: Column, *kinds: str) -> Column:
    return F.coalesce(entry.getField("kind").isin(*kinds), F.lit(False))


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def polarity_score(df: DataFrame, text: str, lexicon: Lexicon, out: str = "polarity") -> DataFrame:
    """Add the lexicon polarity of ``text`` (-1..1): mean over matched words.

    A word's polarity is multiplied by the intensity of a booster or dampener
    just before it (clamped to -1..1), and by -0.5 when a negator stands just
    before the word or just before that intensifier.  No matched word gives
    0; a null text gives null.
    """
    info = "_pol_info"
    df = df.withColumn("_pol_toks", tokens(F.col(text)))
    df = df.withColumn(info, _lookup(lexicon, "_pol_toks")).drop("_pol_toks")

    def contribution(entry: Column, i: Column) -> Column:
        prev = F.get(F.col(info), i - 1)
        prev2 = F.get(F.col(info), i - 2)
        p = entry.getField("polarity")
        # An intensifier without an intensity leaves the word unscaled.
        scaled = p * F.coalesce(prev.getField("intensity"), F.lit(1.0))
        intensified = F.when(scaled > 1.0, F.lit(1.0)).when(scaled < -1.0, F.lit(-1.0)).otherwise(scaled)
        p1 = F.when(_is_kind(prev, *INTENSIFIER_KINDS), intensified).otherwise(p)
        negated = _is_kind(prev, "negator") | (_is_kind(prev, *INTENSIFIER_KINDS) & _is_kind(prev2, "negator"))
        return F.when(_is_kind(entry, "word"), F.when(negated, p1 * POLARITY_NEGATION).otherwise(p1))

    vals = F.filter(F.transform(F.col(info), contribution), lambda v: v.isNotNull())
    df = df.withColumn("_pol_vals", vals)
    n = F.size("_pol_vals")
    total = F.aggregate("_pol_vals", F.lit(0.0), lambda acc, v: acc + v)
    score = F.when(F.col(text).isNull(), F.lit(None).cast("double")).when(n == 0, F.lit(0.0)).otherwise(total / n)
    return df.withColumn(out, score).drop(info, "_pol_vals")


def polarity_labels(df: DataFrame, text: str, lexicon: Lexicon) -> DataFrame:
    """Add ``polarity`` and its sign label ``sentiment`` (only exactly 0 is neutral)."""
    return polarity_score(df, text, lexicon).withColumn("sentiment", polarity_label(F.col("polarity")))


def valence_scores(df: DataFrame, text: str, lexicon: Lexicon) -> DataFrame:
    """Add valence shares ``neg, neu, pos`` (3 places) and ``compound`` (4 places).

    Tokens of one character are ignored.  Each lexicon word scores its
    valence; an all-capitals word in mixed-case text gains 0.733 in
    magnitude; a booster (dampener) among the three preceding tokens adds
    (subtracts) its valence in the word's direction, scaled 1, 0.95 or 0.9
    by distance; each negator among them multiplies by -0.74; words before
    the first contrast word weigh 0.5 and after it 1.5.  Other tokens, and
    words or boosters without a valence, score 0 and count as neutral.  '!' and '?' add emphasis to the larger side.
    A null text gives null scores.
    """
    raw, info, caps, vals = "_val_raw", "_val_info", "_val_caps", "_val_vals"
    kinds, values = "_val_kinds", "_val_values"
    df = df.withColumn(raw, F.filter(tokens(F.col(text), lower=False), lambda t: F.length(t) > 1))
    df = df.withColumn("_val_lower", F.transform(F.col(raw), F.lower))
    df = df.withColumn(info, _lookup(lexicon, "_val_lower")).drop("_val_lower")
    # Per-token kind codes and values as plain arrays, so the scoring lambda
    # compares integers instead of probing structs.
    code = {"word": WORD, "booster": INTENSIFIER, "dampener": INTENSIFIER, "negator": NEGATOR, "contrast": CONTRAST}
    # A word without a valence scores like any other token.
    whens = " ".join(f"WHEN '{k}' THEN {c}" for k, c in code.items())
    kind_of = F.expr(f"transform(_val_info, e -> CASE WHEN e.kind = 'word' AND e.valence IS NULL THEN 0 ELSE CASE e.kind {whens} ELSE 0 END END)")
    df = df.select(
        "*",
        kind_of.alias(kinds),
        F.transform(F.col(info), lambda e: F.coalesce(e.getField("valence"), F.lit(0.0))).alias(values),
        F.transform(F.col(raw), lambda t: (t == F.upper(t)) & (t != F.lower(t))).alias(caps),
    ).drop(info, raw)
    # Whole-text facts are bound to columns once, not re-evaluated per token.
    capdiff, contrast = "_val_capdiff", "_val_contrast"
    df = df.select(
        "*",
        (F.exists(F.col(caps), lambda c: c) & ~F.forall(F.col(caps), lambda c: c)).alias(capdiff),
        F.array_position(F.col(kinds), CONTRAST).alias(contrast),
    )
    caps_differ, contrast_at = F.col(capdiff), F.col(contrast)

    def valence(kind: Column, i: Column) -> Column:
        v = F.get(F.col(values), i)
        v = F.when(F.get(F.col(caps), i) & caps_differ, v + F.signum(v) * CAPS_BOOST).otherwise(v)
        direction = F.when(v < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
        for k, scale in enumerate(BOOSTER_DISTANCE_SCALE, start=1):
            boost = F.get(F.col(values), i - k) * direction * scale
            v = v + F.when(F.get(F.col(kinds), i - k) == INTENSIFIER, boost).otherwise(0.0)
        for k in range(1, len(BOOSTER_DISTANCE_SCALE) + 1):
            v = F.when(F.get(F.col(kinds), i - k) == NEGATOR, v * NEGATION_SCALE).otherwise(v)
        position = i + 1
        v = (
            F.when((contrast_at > 0) & (position < contrast_at), v * BEFORE_CONTRAST)
            .when((contrast_at > 0) & (position > contrast_at), v * AFTER_CONTRAST)
            .otherwise(v)
        )
        return F.when(kind == WORD, v).otherwise(F.lit(0.0))

    df = df.withColumn(vals, F.transform(F.col(kinds), valence))
    src = F.col(text)
    exclaim = F.least(_count_char(src, "!"), F.lit(EXCLAIM_MAX)) * EXCLAIM_STEP
    questions = _count_char(src, "?")
    question = F.when(questions > 1, F.when(questions <= 3, questions * QUESTION_STEP).otherwise(QUESTION_MANY)).otherwise(0.0)
    emphasis = exclaim + question
    p = F.aggregate(vals, F.lit(0.0), lambda a, v: a + F.when(v > 0, v + 1.0).otherwise(0.0))
    n = F.aggregate(vals, F.lit(0.0), lambda a, v: a + F.when(v < 0, v - 1.0).otherwise(0.0))
    z = F.size(F.filter(vals, lambda v: v == 0.0)).cast("double")
    s = F.aggregate(vals, F.lit(0.0), lambda a, v: a + v)
    df = df.select("*", p.alias("_p"), n.alias("_n"), z.alias("_z"), s.alias("_s"), emphasis.alias("_e"))
    pp = F.when(F.col("_p") > -F.col("_n"), F.col("_p") + F.col("_e")).otherwise(F.col("_p"))
    nn = F.when(F.col("_p") < -F.col("_n"), F.col("_n") - F.col("_e")).otherwise(F.col("_n"))
    total = pp + F.abs(nn) + F.col("_z")
    ss = F.when(F.col("_s") > 0, F.col("_s") + F.col("_e")).when(F.col("_s") < 0, F.col("_s") - F.col("_e")).otherwise(F.col("_s"))

    def share(x: Column) -> Column:
        return F.when(src.isNull(), F.lit(None).cast("double")).when(total == 0, F.lit(0.0)).otherwise(F.round(F.abs(x) / total, 3))

    compound = F.when(src.isNull(), F.lit(None).cast("double")).otherwise(F.round(ss / F.sqrt(ss * ss + COMPOUND_ALPHA), 4))
    return df.select(
        "*", share(nn).alias("neg"), share(F.col("_z")).alias("neu"), share(pp).alias("pos"), compound.alias("compound")
    ).drop(kinds, values, caps, vals, capdiff, contrast, "_p", "_n", "_z", "_s", "_e")


def sentiment_labels(df: DataFrame, text: str, lexicon: Lexicon, out: str = "sentiment") -> DataFrame:
    """Add the live classifier's label: the dominant valence share of ``text``."""
    scored = valence_scores(df, text, lexicon)
    return scored.withColumn(out, dominant_label(F.col("neg"), F.col("neu"), F.col("pos"))).drop("neg", "neu", "pos", "compound")


def relabelled(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Stored mentions with a text, labelled again: ``old_sentiment``, the new ``sentiment`` and whether it ``changed``.

    A row whose old label was unreadable (null) counts as changed.
    """
    fresh = sentiment_labels(rows.where("tweet IS NOT NULL").withColumnRenamed("sentiment", "old_sentiment"), "tweet", lexicon, out="label")
    # A one-row generator keeps later filters from copying the whole scorer into their condition.
    fresh = fresh.select(*[c for c in fresh.columns if c != "label"], F.explode(F.array("label")).alias("sentiment"))
    return fresh.withColumn("changed", ~F.col("old_sentiment").eqNullSafe(F.col("sentiment")))


def scorer_agreement(mentions: DataFrame, text: str, lexicon: Lexicon) -> DataFrame:
    """How many mentions get each pair of labels from the two scorers.

    ``mentions`` may hold copies of a record (same ``partition`` and
    ``offset``); they count once.  They are removed after scoring, so the
    shuffle moves labels, not texts.
    """
    labelled = polarity_labels(sentiment_labels(mentions, text, lexicon, out="valence_sentiment"), text, lexicon)
    pairs = labelled.select("partition", "offset", "valence_sentiment", F.col("sentiment").alias("polarity_sentiment")).distinct()
    return pairs.groupBy("valence_sentiment", "polarity_sentiment").agg(F.count("*").alias("mentions"))


def term_frequency(texts: DataFrame, text: str, lexicon: Lexicon, terms: DataFrame) -> DataFrame:
    """How often each lexicon term occurs: ``term, kind, mentions, occurrences``.

    ``texts`` holds one row per mention.  Matching tokens are counted inside
    each row (narrow), so only (term, count) pairs are aggregated, with a
    map-side combine; terms never seen appear with zeros.
    """
    per_text = texts.select(tokens(F.col(text)).alias("_toks"))
    if lexicon.entries:
        per_text = per_text.select(F.expr(f"filter(_toks, t -> t IN ({lexicon.terms_sql()}))").alias("_m"))
    else:
        per_text = per_text.select(F.array().cast("array<string>").alias("_m"))
    # One row per matched token (an occurrence) plus one per distinct term of
    # the text (a mention), from a single tokenisation.
    marks = F.concat(
        F.transform("_m", lambda t: F.struct(t.alias("term"), F.lit(1).alias("o"), F.lit(0).alias("m"))),
        F.transform(F.array_distinct("_m"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("o"), F.lit(1).alias("m"))),
    )
    counts = (
        per_text.select(F.explode(marks).alias("x"))
        .groupBy(F.col("x.term").alias("term"))
        .agg(F.sum("x.m").alias("mentions"), F.sum("x.o").alias("occurrences"))
    )
    return terms.select("term", "kind").join(counts, "term", "left").select(
        "term",
        "kind",
        F.coalesce(F.col("mentions"), F.lit(0)).cast("long").alias("mentions"),
        F.coalesce(F.col("occurrences"), F.lit(0)).cast("long").alias("occurrences"),
    )
