"""Language identification by its accuracy on texts it did not learn from."""

import random
import zlib

import numpy as np
import pyarrow as pa

from dockcast.llm.language import document_languages, predict_language, train_language

# Invented syllables that stand for two languages.
SYLLABLES = {"xx": ["ba", "lo", "mi", "ten", "ra"], "yy": ["schu", "gra", "lo", "ung", "ék"]}


def texts(n, longest=12):
    pick = random.Random(4)
    for i in range(n):
        lang = pick.choice(list(SYLLABLES))
        yield i, " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(pick.randrange(3, longest))), lang


def table(spark, rows):
    ids, text, lang = ([row[k] for row in rows] for k in range(3))
    return spark.createDataFrame(pa.table([pa.array(ids, pa.int64()), pa.array(text, pa.string()), pa.array(lang, pa.string())], ["doc_id", "text", "lang"]))


def test_held_out_accuracy_and_odd_texts(spark):
    rows = list(texts(400))
    odd = [(900, None, "xx"), (901, "", "xx"), (902, " 12 !? ", "yy"), (903, "Á", "yy"), (None, "balo mira", "xx"), (904, "tenra " * 40_000, "xx"), (905, "schugra", None)]
    docs = table(spark, rows + rows[:50] + odd)
    found = predict_language(docs.selectExpr("*", "1 AS score", "'x' AS found"), train_language(docs))
    assert found.columns == ["doc_id", "text", "lang", "found", "lang_pred", "score"]
    found = {row.doc_id: row for row in found.collect()}
    assert all(0 <= row.score <= 1 for row in found.values())
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert (found[None].lang_pred, found[904].lang_pred, found[905].lang_pred) == ("xx", "xx", "yy")
    apart = [i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(apart) > 50
    assert np.mean([found[i].lang_pred == found[i].lang for i in apart]) > 0.97


def test_without_labelled_texts(spark):
    docs = table(spark, [(1, "balo", None), (2, None, "xx")])
    assert {row.lang_pred for row in predict_language(docs, train_language(docs)).collect()} == {"und"}
    assert predict_language(docs.limit(0), train_language(docs)).count() == 0


def test_held_out_documents_of_a_table(spark, sf001):
    found = document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    right = found.lang_pred == found.lang
    assert right.mean() > 0.98
    assert abs(found.score.mean() - right.mean()) < 0.05
