"""Feature engineering: hashed term counts, TF-IDF, word vectors, category
indexes and assembled feature vectors.

MLlib stages are used where they exist (HashingTF, StringIndexer).  Long-form outputs (one row per document and term) are
plain aggregations and joins, so they scale with the data instead of a
vocabulary held on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubestat.functions.text import tokenize
from cubestat.operators.ordering import running_total
from cubestat.operators.relational import join_frequent
from cubestat.session import ensure_checkpoint_dir

#: Terms whose weights every task holds: most occurrences are of these, so that few are shuffled.
BROADCAST_TERMS = 50_000


def vector_parts(vector: Column | str) -> Column:
    """A vector column as ``struct(type, size, indices, values)``, computed
    JVM-side; sparse vectors stay sparse."""
    v = F.col(vector) if isinstance(vector, str) else vector
    return F.unwrap_udt(v)


# --- text ---------------------------------------------------------------------

def tokenize_docs(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add the tokens of a text column (NULL text gives NULL)."""
    return df.withColumn(out, tokenize(text))


def hashing_tf(df: DataFrame, tokens: str, num_features: int, out: str = "tf") -> DataFrame:
    """Term counts in ``num_features`` hashed buckets as a sparse vector
    (MurmurHash3 x86 32-bit, seed 42, of each token's UTF-8 bytes)."""
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=num_features).transform(df)


def hashing_tf_long(df: DataFrame, id_col: str, tokens: str, num_features: int) -> DataFrame:
    """Hashed term counts in long form: one row ``(id, bucket, tf)`` per
    document and non-empty bucket."""
    hashed = hashing_tf(df.select(id_col, tokens), tokens, num_features, "_tf")
    parts = hashed.select(id_col, vector_parts("_tf").alias("_p"))
    cells = parts.select(id_col, F.explode(F.arrays_zip(F.col("_p.indices").alias("bucket"),
                                                        F.col("_p.values").alias("tf"))).alias("_c"))
    return cells.select(id_col, F.col("_c.bucket").cast("int").alias("bucket"),
                        F.col("_c.tf").alias("tf"))


def term_counts(df: DataFrame, id_col: str, tokens: str) -> DataFrame:
    """``(id, term, tf)``: occurrences of each term in each document.  Documents are
    shuffled whole, which takes less than a row for each of their terms."""
    exploded = df.select(id_col, tokens).repartition(id_col).select(id_col, F.explode(tokens).alias("term"))
    return exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).cast("double").alias("tf"))


def tf_idf(df: DataFrame, id_col: str, tokens: str, n_docs: int | None = None) -> DataFrame:
    """TF-IDF over a vocabulary of every term, long form ``(id, term, tf,
    idf, tfidf)`` with ``idf = ln((N + 1) / (df + 1))``.

    Document frequencies come from one aggregation over the (document, term)
    pairs and are joined back on the term.  ``N``, the number of rows with tokens,
    is counted unless the caller gives it in ``n_docs``, which saves a pass over all tokens."""
    docs = df.filter(F.col(tokens).isNotNull())
    return _weigh(term_counts(docs, id_col, tokens), id_col, "term", docs.count() if n_docs is None else n_docs)


def _weigh(tf: DataFrame, id_col: str, term: str, n_docs: int) -> DataFrame:
    ensure_checkpoint_dir(tf.sparkSession)
    frequencies = tf.groupBy(term).agg(F.count(F.lit(1)).alias("_df")).checkpoint()
    idf = F.log((F.lit(float(n_docs)) + 1.0) / (F.col("_df").cast("double") + 1.0))
    return join_frequent(tf, frequencies, term, "_df", most=BROADCAST_TERMS).select(id_col, term, "tf", idf.alias("idf")) \
        .withColumn("tfidf", F.col("tf") * F.col("idf"))


def hashed_tf_idf(df: DataFrame, id_col: str, tokens: str, num_features: int) -> DataFrame:
    """TF-IDF over hashed buckets instead of a vocabulary, long form ``(id,
    bucket, tf, idf, tfidf)`` with ``idf = ln((N + 1) / (df + 1))`` where
    ``df`` counts the documents with a token in the bucket.  The same
    numbers as MLlib's ``HashingTF`` followed by ``IDF``, computed as an
    aggregation and a join, so the bucket count can be large."""
    docs = df.filter(F.col(tokens).isNotNull())
    return _weigh(hashing_tf_long(docs, id_col, tokens, num_features), id_col, "bucket", docs.count())


def word_vectors(df: DataFrame, words: str, size: int = 3, window: int = 2, seed: int = 42) -> DataFrame:
    """A vector for every distinct word of the ``words`` arrays: ``word``,
    ``frequency`` and ``vector``, an ``array<double>``.

    Every word has fixed random marks.  Its vector is the average of the marks
    of all words found within ``window`` places of it (random indexing), so words
    used alike get vectors that are alike; a word without neighbours gets zeros.
    Marks are whole numbers: their sums, and so the vectors, are the same in
    any order and number of partitions.  Sums are partly formed before the
    shuffle, and no task or driver holds the vocabulary."""
    scale = 1 << 19
    marks = df.select(words, F.transform(words, lambda w: F.array(*[
        F.shiftright(F.xxhash64(w, F.lit(seed), F.lit(k)), 44) for k in range(size)])).alias("_marks"))
    offsets = [d for d in range(-window, window + 1) if d]

    def around(word, i):
        near = [F.get("_marks", i + d) for d in offsets]
        sums = [sum((F.coalesce(F.get(n, F.lit(k)), F.lit(0)) for n in near), F.lit(0)).alias(f"_s{k}") for k in range(size)]
        return F.struct(word.alias("word"), *sums, sum((n.isNotNull().cast("int") for n in near), F.lit(0)).alias("_near"))

    found = marks.select(F.inline(F.transform(words, around)))
    totals = found.groupBy("word").agg(F.count(F.lit(1)).alias("frequency"), F.sum("_near").alias("_near"),
                                       *[F.sum(f"_s{k}").alias(f"_s{k}") for k in range(size)])
    return totals.select("word", "frequency", F.array(*[
        F.coalesce(F.try_divide(F.col(f"_s{k}").cast("double"), F.col("_near") * F.lit(float(scale))), F.lit(0.0))
        for k in range(size)]).alias("vector"))


def document_vectors(df: DataFrame, id_col: str, words: str, vectors: DataFrame, size: int = 3) -> DataFrame:
    """``id_col`` and ``vector``, the average of the vectors (``word``,
    ``frequency``, ``vector``) of each document's words, every occurrence
    counting; a document without words gets zeros."""
    counts = df.select(id_col, F.explode_outer(words).alias("word")).groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("_n"))
    joined = join_frequent(counts, vectors, "word", "frequency", "left")
    return joined.groupBy(id_col).agg(F.array(*[
        F.coalesce(F.sum(F.col("_n") * F.get("vector", F.lit(k))), F.lit(0.0)) / F.sum("_n") for k in range(size)]).alias("vector"))


# --- categories and numeric features -------------------------------------------

def string_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Map categories to 0.0, 1.0, ... by descending frequency, ties
    alphabetical; NULL stays NULL."""
    model = StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc",
                          handleInvalid="keep").fit(df.filter(F.col(col).isNotNull()))
    return model.transform(df).withColumn(
        out, F.when(F.col(col).isNotNull(), F.col(out)))


def frequency_index(df: DataFrame, col: str, count_col: str = "n_rows",
                    out: str = "index") -> DataFrame:
    """The index table behind :func:`string_index`, as rows: each non-NULL
    value with its row count and its position (0.0 for the most frequent,
    ties in code-point order).  Positions come from a distributed running
    count, so even a high-cardinality column is never ranked in one task."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias(count_col))
    ranked = running_total(counts, [F.col(count_col).desc(), F.col(col).asc()], F.lit(1), out)
    return ranked.withColumn(out, F.col(out).cast("double"))


def sparse_encode(number: Column, flag: Column, category_index: Column,
                  n_categories: int) -> list[Column]:
    """``size, indices, values`` of the sparse vector [number, flag, one-hot
    category]: slot 0 the number, slot 1 1.0 when the flag holds, slot
    ``2 + index`` 1.0 for the category (none for a NULL category).  Zero
    slots are left out and indices ascend, as in a sparse vector."""
    empty_i = F.array().cast("array<int>")
    empty_v = F.array().cast("array<double>")
    nz = number.isNotNull() & (number != 0)
    has_flag = F.coalesce(flag, F.lit(False))
    indices = F.concat(
        F.when(nz, F.array(F.lit(0))).otherwise(empty_i),
        F.when(has_flag, F.array(F.lit(1))).otherwise(empty_i),
        F.when(category_index.isNotNull(),
               F.array((category_index + 2).cast("int"))).otherwise(empty_i))
    values = F.concat(
        F.when(nz, F.array(number)).otherwise(empty_v),
        F.when(has_flag, F.array(F.lit(1.0))).otherwise(empty_v),
        F.when(category_index.isNotNull(), F.array(F.lit(1.0))).otherwise(empty_v))
    return [F.lit(2 + n_categories).cast("int").alias("size"), indices.alias("indices"),
            values.alias("values")]


class FeatureExtractor(Transformer, HasInputCols, HasLabelCol, HasOutputCol,
                       DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that outputs exactly ``(label, features)``: the label
    column cast to double and the input columns packed as one vector in order,
    so that any estimator can follow.  ``keepCols`` names columns that pass through
    before these.  Saved and reloaded with the pipeline."""

    keepCols = Param(Params._dummy(), "keepCols", "columns that pass through unchanged", TypeConverters.toListString)

    def __init__(self, inputCols: Sequence[str] | None = None, labelCol: str = "label",
                 outputCol: str = "features", keepCols: Sequence[str] = ()):
        super().__init__()
        self._setDefault(labelCol="label", outputCol="features", keepCols=[])
        self._set(keepCols=list(keepCols))
        kwargs = {"labelCol": labelCol, "outputCol": outputCol}
        if inputCols is not None:
            kwargs["inputCols"] = list(inputCols)
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feats = F.array(*[F.col(c).cast("double") for c in self.getInputCols()])
        return dataset.select(*self.getOrDefault(self.keepCols), F.col(self.getLabelCol()).cast("double").alias("label"),
                              array_to_vector(feats).alias(self.getOutputCol()))


def map_rows(df: DataFrame, exprs: Sequence[Column | str]) -> DataFrame:
    """Row-to-row mapping written as column expressions (SQL text or
    Columns), evaluated JVM-side."""
    return df.select(*[F.expr(e) if isinstance(e, str) else e for e in exprs])
