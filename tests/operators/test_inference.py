from pitlake.operators.inference import with_embedding
from tests.support import rows_of


def test_embedding_limits_batch_size_per_model_call(spark):
    class BatchSizeEmbedder:
        name = "call_size"

        def embed(self, texts):
            return [[int(text), len(texts)] for text in texts]

    texts_df = spark.range(0, 1500, numPartitions=1).selectExpr(
        "id", "string(id) AS text"
    )
    embedded_rows = rows_of(with_embedding(texts_df, "text", BatchSizeEmbedder()))
    assert sorted((row_id, vector[0]) for row_id, _, vector in embedded_rows) == [
        (n, n) for n in range(1500)
    ]
    assert max(vector[1] for *_, vector in embedded_rows) <= 512
