"""Small document tables for the corpus tests; all texts are made up for them."""

from pyspark.sql import types as T

# The extra columns carry names that the operators use for their own results.
SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("size", T.StringType()), T.StructField("component_id", T.StringType()),
    T.StructField("group_size", T.StringType()), T.StructField("words", T.StringType())])

ODD_TEXTS = [None, "", " \t\n", "one", "one", "A b C", "a b c", "é ü x\x0by", "word " * 3000, "\U0001F600 中文 don't",
             "  two  spaces\n\nlines ", "a\x1cb"]


def documents(spark, rows):
    """Rows of (doc_id, text[, lang[, source]])."""
    filled = [tuple(r) + (None,) * (4 - len(r)) + ("x",) * 4 for r in rows]
    return spark.createDataFrame(filled, SCHEMA)


def odd_documents(spark):
    rows = [(k, t, "en" if k % 2 else None, "s%d" % (k % 3) if k % 4 else None) for k, t in enumerate(ODD_TEXTS)]
    return documents(spark, rows + [(None, "no id", "en", "s1"), (None, None, None, None)])
