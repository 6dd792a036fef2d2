"""Runnable vector-feature query over the stored embeddings, with DuckDB SQL for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.functions.documents import vector_features
from lakeloom.tables import load


def embedding_features(spark: SparkSession, d: str) -> DataFrame:
    """Per vector: element count, mean, first element, a copy scaled by 2 and the vector repeated."""
    vecs = load(spark, d, "embeddings")
    feats = vector_features(vecs["embedding"], 2.0)
    return vecs.select("vec_id", *[feats[k].alias(k) for k in ["dims", "mean", "first", "scaled", "repeated"]])


# ------------------------------------------- the same results stated in DuckDB SQL

EMBEDDING_FEATURES_SQL = """
SELECT vec_id, CAST(len(embedding) AS INTEGER) AS dims,
       CASE WHEN len(embedding) = 0 OR list_count(embedding) < len(embedding) THEN NULL
            ELSE list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE))) / len(embedding) END AS mean,
       CAST(embedding[1] AS DOUBLE) AS first,
       list_transform(embedding, lambda x: CAST(x AS DOUBLE) * 2.0) AS scaled,
       CASE WHEN embedding IS NOT NULL THEN list_concat(embedding, embedding) END AS repeated
FROM embeddings
"""
