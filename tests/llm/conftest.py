import pytest

WORDS = [f"w{n}" for n in range(400)]


@pytest.fixture(scope="session")
def documents(spark):
    """Make documents from (id, text) pairs; an extra column bears a name the operators use."""

    def make(rows):
        return spark.createDataFrame([(i, text, f"s{(i or 0) % 3}", 7) for i, text in rows], "doc_id long, text string, source string, row int")

    return make


def words(start, n):
    return " ".join(WORDS[(start * 37 + k * (start + 1)) % 400] for k in range(n))


ODD = [(None, None), (1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "One"), (6, words(3, 60)), (6, words(3, 60)), (7, "é ß"), (8, "x" * 70_000)]
