"""Sentiment labels: canonical names, label styles and label rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical labels in report column order.
LABELS = ("negative", "neutral", "positive")

# Label texts of the live classifier, as written to the store.
STORE_STYLE = {"negative": "Negative sentiment", "neutral": "Neutral sentiment", "positive": "Positive sentiment"}


def styled(label: Column, style: str = "lower") -> Column:
    """Render a canonical label: 'lower', 'upper' or 'store' style."""
    if style == "lower":
        return label
    if style == "upper":
        return F.upper(label)
    if style == "store":
        return F.concat(F.initcap(label), F.lit(" sentiment"))
    raise ValueError(f"unknown label style {style!r}")


def canonical_label(text: Column) -> Column:
    """Map any stored label text to a canonical label, or null.

    Accepted: the label word in any case, alone or followed by ' sentiment'.
    """
    word = F.regexp_extract(F.lower(text), r"^(negative|neutral|positive)( sentiment)?\z", 1)
    return F.when(word != "", word)


def dominant_label(neg: Column, neu: Column, pos: Column) -> Column:
    """Label of the largest share; ties go negative, then neutral, then positive.

    Null when any share is null.
    """
    return (
        F.when(neg.isNull() | neu.isNull() | pos.isNull(), F.lit(None).cast("string"))
        .when((neg >= neu) & (neg >= pos), "negative")
        .when(neu >= pos, "neutral")
        .otherwise("positive")
    )


def sign_label(score: Column, style: str = "upper") -> Column:
    """Label a score by its sign; null for a null or NaN score."""
    label = (
        F.when(score.isNull() | F.isnan(score), F.lit(None).cast("string"))
        .when(score < 0, "negative")
        .when(score == 0, "neutral")
        .otherwise("positive")
    )
    return styled(label, style)


def polarity_label(polarity: Column) -> Column:
    """Lower-case label by the sign of a polarity rounded to six places."""
    rounded = F.round(polarity, 6)
    return (
        F.when(rounded.isNull(), F.lit(None).cast("string"))
        .when(rounded > 0, "positive")
        .when(rounded < 0, "negative")
        .otherwise("neutral")
    )
