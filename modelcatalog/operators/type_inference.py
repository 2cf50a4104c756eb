"""Predicting a column's data type from its table and column names.

A multinomial naive Bayes model (Spark ML) over hashed name tokens, trained
on catalog columns whose type the decoder reported. It fills types the
decoder left empty and is checked on a held-out share of the labelled rows.
Tokenising, hashing, training and scoring all run as Spark jobs.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16
_SPLIT = r"[^\p{L}\p{Nd}]+"


def name_tokens(table: str = "TableName", column: str = "ColumnName"):
    """Lower-cased word tokens of both names, tagged by origin, plus the whole
    column name as one token."""
    def words(c: str, tag: str):
        parts = F.filter(F.split(F.lower(F.coalesce(F.col(c), F.lit(""))), _SPLIT), lambda w: F.length(w) > 0)
        return F.transform(parts, lambda w: F.concat(F.lit(tag), w))
    whole = F.array(F.concat(F.lit("n:"), F.lower(F.coalesce(F.col(column), F.lit("")))))
    return F.concat(words(table, "t:"), words(column, "c:"), whole)


def held_out(share: float = 0.2, seed: int = 17):
    """Deterministic split flag by table and column name, so that no pair of
    names is both learned from and tested."""
    names = [F.lower(F.coalesce(F.col(c), F.lit(""))) for c in ("TableName", "ColumnName")]
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *names), 11).cast("double") / F.lit(float(1 << 53))
    return u < F.lit(share)


def data_type_from_name(columns: DataFrame, key: str = "ModelColumnId") -> DataFrame:
    """Every catalog column with its observed and predicted data type.

    Columns: ModelColumnId, FileId, TableName, ColumnName, DataType,
    predicted_type, held_out (rows excluded from training, for measuring
    accuracy), filled (DataType was empty and the prediction fills it).
    """
    rows = columns.select(key, "FileId", "TableName", "ColumnName", "DataType",
                          name_tokens().alias("_tokens"), held_out().alias("held_out"))
    tf = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=NUM_FEATURES)
    feats = tf.transform(rows)
    train = feats.where(F.col("DataType").isNotNull() & ~F.col("held_out"))
    indexer = StringIndexer(inputCol="DataType", outputCol="_label", handleInvalid="skip").fit(train)
    model = NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=1.0,
                       modelType="multinomial").fit(indexer.transform(train))
    scored = model.transform(feats)
    named = IndexToString(inputCol="prediction", outputCol="predicted_type",
                          labels=indexer.labelsArray[0]).transform(scored)
    return named.select(key, "FileId", "TableName", "ColumnName", "DataType", "predicted_type", "held_out",
                        F.col("DataType").isNull().alias("filled"))


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of held-out labelled rows whose type is predicted exactly."""
    h = predictions.where(F.col("held_out") & F.col("DataType").isNotNull())
    return h.agg(F.avg((F.col("predicted_type") == F.col("DataType")).cast("double")).alias("accuracy"),
                 F.count(F.lit(1)).alias("rows"))
