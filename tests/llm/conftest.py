import pytest

#: Column names that the operators use for themselves, to see that a table may have them too.
CLASHING = ("id", "copy", "of", "fp", "key", "size", "row", "runs", "document", "data", "taken", "score", "rules", "count", "cleaned", "line_counts", "target")


@pytest.fixture()
def corpus(spark):
    """Build a table of documents from (doc_id, text) or (doc_id, text, source), with clashing extra columns."""

    def build(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or ""), *["x"] * len(CLASHING)) for r in rows]
        return spark.createDataFrame(full, schema).repartition(3)

    return build
