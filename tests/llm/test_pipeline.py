from corpus_pipeline import drop_near_duplicates

from .conftest import ODD, words


def test_one_row_of_each_group_of_copies_stays(spark, documents):
    copied = words(5, 60)
    rows = [(6, copied), (6, copied), (None, copied), (7, copied), (6, words(9, 60)), (8, None), (9, None), (None, None), (10, "")]
    kept = drop_near_duplicates(spark, documents(rows), "").collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept if r["text"]) == sorted([("6", copied), ("6", words(9, 60))])
    assert sorted(str(r["doc_id"]) for r in kept if not r["text"]) == ["10", "8", "9", "None"]
