"""Near-duplicate document detection using MinHash with sequential Bayesian verification.

Documents that share a band are candidates. Their signatures are compared a batch at a time, and a
pair is pruned once its posterior probability of reaching the threshold is negligible
(``minhash.Similarity``). The rest are verified on full shingle sets to rule out false positives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.dedup.clustering import cluster_similar_texts
from topicmill.llm.dedup.minhash import Similarity, WordShingles
from topicmill.llm.support.rows import apply_keep_decisions, row_key

NEAR_DUPLICATE_SIMILARITY = Similarity(
    WordShingles(5), threshold=0.8, miss_probability=1e-6, band_rows=6
)


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the component's smallest ID) and kept for each row.

    A text that is null or has no words is never linked. A row with a null ID can still connect
    other rows, but is kept only if all IDs in its component are null. Duplicate rows get the same
    result. Different texts with the same ID are separate documents. Other columns are ignored, and
    empty input gives empty output.
    """
    return _mark_duplicates(docs, similarity).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep one row per component, as chosen by ``find_near_duplicates``, preserving all columns."""
    return apply_keep_decisions(docs, _mark_duplicates(docs, similarity))


def _mark_duplicates(docs: DataFrame, similarity: Similarity) -> DataFrame:
    # Null IDs sort last, and the text hash breaks ties between equal IDs.
    sort_key = F.struct(F.col("row_key.doc_id").isNull().alias("lacks_id"), "row_key")
    clustered = cluster_similar_texts(
        docs.select(row_key(), "text"), similarity, sort_key, count_shingles=True
    )
    return clustered.selectExpr(
        "row_key.doc_id AS doc_id",
        "n_shingles",
        "first.row_key.doc_id AS component_id",
        "row_key = first.row_key AS kept",
        "row_key",
    )
