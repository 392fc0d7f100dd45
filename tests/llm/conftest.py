import pytest

#: Made-up documents with odd rows: nulls, empty and repeated texts, repeated rows, a clashing column name.
PROSE = "the quick fox and the lazy dog ran over a green hill to the old mill by the river in the early morning light".split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    long = "\n".join(" ".join(PROSE[i % 7:]) + f" {i}" for i in range(400))
    rows = [(1, "one\ntwo\nthree\nfour", 0), (2, "x\none\ntwo\nthree\ny", 0), (3, None, 1), (4, "", 1), (None, "one\ntwo\nthree", 1),
            (5, long, 2), (6, long, 2), (6, long, 2), (7, "\n\n\n\n", 3), (8, "\n\n\n\n", 3), (None, None, 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, key int")
