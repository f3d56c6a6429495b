import pytest

from reelmart.llm.corpus import row_key

ROW_COUNT = 500_000


@pytest.mark.parametrize(
    ("doc_id", "text"),
    [
        ("bigint(NULL)", "md5(string(id))"),
        ("7L", "md5(string(id))"),
        ("id", "string(NULL)"),
    ],
    ids=["no ids", "one id", "no texts"],
)
def test_row_keys_are_unique_where_32_bit_hashes_would_collide(spark, doc_id, text):
    docs = spark.range(ROW_COUNT).selectExpr(f"{doc_id} AS doc_id", f"{text} AS text")
    assert docs.select(*row_key()).distinct().count() == ROW_COUNT
