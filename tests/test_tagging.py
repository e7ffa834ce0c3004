"""Tagging web text with registered company names."""

from brandlens.operators.tagging import tag_company_mentions
from tests import reference as ref

# Made-up documents and registry names.
DOCS = [
    (1, "Acme Corp rocks. I love ACME CORP! acme corporation is different"),
    (2, "acmecorp x-acme corp acme corp2 (acme corp)"),
    (3, "aa aa aa aa aa"),
    (4, "Héllo Wörld ltd, héllo wörld ltd."),
    (5, None),
    (6, "@home! is @home!, not x@home!"),
    (7, "the 3m company and 3m, not 3mx; e-mail: ops@acme corp"),
    (8, "we like O'Brien & Sons, and back\\slash ltd too"),
]
NAMES = [(1, " Acme Corp"), (2, "acme corp"), (3, "aa aa"), (4, "Héllo Wörld Ltd"), (5, ""), (6, None), (7, "@home!"), (8, "3M"), (9, "O'Brien & Sons"), (10, "Back\\Slash Ltd")]


def test_word_boundaries_and_counts(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    names = spark.createDataFrame(NAMES, "id long, name string")
    got = {(r.doc_id, r.name_key): r.occurrences for r in tag_company_mentions(docs, names).collect()}
    assert got == ref.tag_counts(DOCS, [n for _, n in NAMES])
    assert got[(1, "acme corp")] == 2 and got[(3, "aa aa")] == 2 and got[(6, "@home!")] == 2
    assert got[(8, "o'brien & sons")] == 1 and got[(8, "back\\slash ltd")] == 1


def test_names_without_letters_and_many_names(spark):
    # Made up for the test: a name of punctuation only among 50,000 others.
    docs = spark.createDataFrame([(1, "we like !!! and company 77"), (2, "a!!!b")], "doc_id long, text string")
    names = spark.range(50_000).selectExpr("id", "concat('Company ', id) AS name").union(spark.createDataFrame([(-1, "!!!")], "id long, name string"))
    got = {(r.doc_id, r.name_key): r.occurrences for r in tag_company_mentions(docs, names).collect()}
    assert got == {(1, "!!!"): 1, (1, "company 77"): 1}


def test_registered_job_on_real_documents(spark, small):
    from brandlens.plans import batch

    docs = ref.read(small, "documents")
    names = list(ref.read(small, "subscribers").name)
    got = {(r.doc_id, r.name_key): r.occurrences for r in batch.web_text_company_tagging(spark, small).collect()}
    assert got == ref.tag_counts(list(zip(docs.doc_id, docs.text)), names)
