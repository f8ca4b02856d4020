import os
import random
import time
from math import gcd
from zlib import crc32

import numpy as np
import pyarrow as pa

from dockcast.llm.contamination import find_benchmark_passages
from dockcast.llm.lines import drop_repeated_lines
from dockcast.llm.packing import pack, plan_sequences
from dockcast.llm.pages import extract_main_text, main_text
from dockcast.llm.pieces import PieceCounter, count_pieces
from dockcast.llm.quality import judge_quality
from dockcast.llm.replies import link_replies
from dockcast.llm.secrets import find_secrets
from dockcast.llm.toxicity import fit, score_toxicity, train_toxicity

from .conftest import ODD, words

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_lines_of_many_documents_go(documents):
    rows = [(k, f"own {k}\n  Shared LINE \nshared line") for k in range(10)] + [(99, "rare\nother")] + ODD
    found = {r["doc_id"]: r for r in drop_repeated_lines(documents(rows)).collect() if r["doc_id"] in (0, 99)}
    assert (found[0]["text"], found[0]["n_lines"], found[0]["n_dropped"], found[0]["row"]) == ("own 0", 3, 2, 7)
    assert (found[99]["text"], found[99]["n_dropped"]) == ("rare\nother", 0)
    assert drop_repeated_lines(documents(ODD)).count() == len(ODD)
    assert drop_repeated_lines(documents([])).count() == 0


def test_passages_are_found_whole(spark, documents):
    item = words(5, 14)
    rows = [(1, "start " + item.upper() + " end"), (2, " ".join(item.split()[:9])), (3, "a short, Item!"), (4, item + " " + item)]
    items = spark.createDataFrame([(7, item), (8, "Short item"), (9, None), (10, "...")], "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_benchmark_passages(documents(rows), items).collect()}
    assert found == {1: (16, 14, ["7"]), 2: (9, 0, []), 3: (3, 2, ["8"]), 4: (28, 28, ["7"])}
    assert find_benchmark_passages(documents(ODD), items).where("n_hit > 0").count() == 0
    assert find_benchmark_passages(documents([]), items).count() == 0


def test_packing_round_trip(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = [(k, words(k, 1 + k * 7 % 90)) for k in range(60)] + ODD
    pieces = pack(documents(rows), VOCABULARY, capacity=64).collect()
    ids = {}
    for doc_id, text in rows:
        ids.setdefault((doc_id), []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    for piece in pieces:
        cuts = [i[piece["start"] : piece["start"] + piece["length"]] for i in ids[piece["doc_id"]]]
        assert piece["ids_crc32"] in [crc32(np.array(cut, np.uint32).tobytes()) for cut in cuts]
    ends = {}
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == ends.get(piece["sequence_id"], 0)
        ends[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert sum(p["length"] for p in pieces) == sum(len(i) for texts in ids.values() for i in texts)
    assert max(ends.values()) <= 64


def test_plans_use_every_piece_once():
    rng = np.random.default_rng(1)
    counts = np.bincount(rng.integers(1, 257, 3000), minlength=257)
    used = np.zeros(257, int)
    for times, lengths in plan_sequences(counts):
        assert sum(lengths) <= 256
        np.add.at(used, lengths, times)
    assert (used == counts).all()


def test_longest_pieces_are_counted(documents):
    rng = random.Random(2)
    for _ in range(60):
        pieces = {"".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(12)}
        known = pieces | {letter for piece in pieces for letter in piece}
        word, at, n = "".join(rng.choices("abcd", k=14)), 0, 0
        while at < len(word):
            at += max([k for k in range(1, len(word) - at + 1) if word[at : at + k] in known], default=1)
            n += 1
        assert PieceCounter(pieces).count(word) == n
    assert count_pieces(documents(ODD), {"one"}).where("doc_id = 4").first()["n_tokens"] == 1


def test_toxic_words_and_their_misspellings_are_learned(spark, documents):
    # Made-up texts: every fourth one holds an insult.
    texts = [words(k, 40) + (" you idiot" if k % 4 == 0 else " you there") for k in range(400)]
    model = fit(pa.array(texts), np.array([float(k % 4 == 0) for k in range(400)]))
    bad, worse, good = model.scores(pa.array([words(900, 40) + " idiot", words(901, 40) + " idiott", words(902, 40)]))
    assert bad > 0.7 and worse > good and good < 0.5
    assert score_toxicity(documents(ODD), model).count() == len(ODD)
    untrained = train_toxicity(documents(ODD), spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(documents(ODD), untrained).where("predicted = 1").count() == 0


def test_toxicity_is_learned_in_a_task_and_not_in_the_driver(spark, monkeypatch):
    # Made-up texts: every fourth one holds an insult.
    rows = [(k, words(k, 40) + (" you idiot" if k % 4 == 0 else " you there"), int(k % 4 == 0)) for k in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    _, texts, toxic = zip(*[row for row in rows if crc32(str(row[0]).encode()) % 3 != 1])
    expected = fit(pa.array(texts), np.array(toxic, float)).scores(pa.array(texts))
    monkeypatch.setattr("dockcast.llm.toxicity.fit", None)
    assert np.allclose(train_toxicity(known.drop("toxic"), known.drop("text")).scores(pa.array(texts)), expected)


def test_rare_insults_are_learned():
    # Made-up texts: 36 of 1,000 hold one of four insults, each in under 1 % of them.
    insults = {k * 27: ("idiot", "moron", "cretin", "dimwit")[k % 4] for k in range(36)}
    toxic = np.array([float(k in insults) for k in range(1000)])
    model = fit(pa.array([f"{words(k, 9)} {insults.get(k, words(k + 7, 1))}" for k in range(1000)]), toxic)
    *bad, good = model.scores(pa.array([f"{words(1003, 9)} {word}" for word in ("idiot", "moron", "cretin", "dimwit", "w5")]))
    assert min(bad) > 4 * good


def test_junk_is_rejected(documents):
    good = [(k, words(k, 120)) for k in range(400) if gcd(k + 1, 400) == 1]  # others repeat their words
    junk = [(1000 + k, " ".join(f"{w}%%%" for w in words(k, 120).split())) for k in range(10)] + [(2000, "a b c " * 40)]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(documents(good + junk)).collect()}
    assert all(kept[k] for k, _ in good) and not any(kept[k] for k, _ in junk)
    assert judge_quality(documents(ODD)).where("NOT base_failed").count() == 2
    assert judge_quality(documents([])).count() == 0


def test_one_bad_vote_need_not_condemn_a_text(documents):
    """A few good texts repeat a line; junk is full of symbols, and half of it of marks, too."""
    good = [(k, words(k, 120)) for k in range(1000) if gcd(k + 1, 400) == 1]
    lists = [(k, f"{words(2, 100)}\nyes\nyes") for k in (2000,)]
    junk = [(3000 + k, " ".join(f"{w}%%%" + "!!" * (k % 2) for w in words(k * 2, 120).split())) for k in range(20)]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(documents(good + lists + junk)).collect()}
    assert all(kept[k] for k, _ in good + lists) and not any(kept[k] for k, _ in junk)


def test_secrets_and_their_owners(documents):
    # The credentials here are made up for the test.
    live, copied = "aB3dE5gH7jK9mN1pQ3sT", "Zx9Cv8Bn7Mq6We5Rt4Yu3"
    rows = [(1, f"é {live} Token = abcdefghijkl; token: short"), (2, f"see {copied}"), (3, copied), (4, "AKIA" + "X" * 14 + " 0123456789abcdef")]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in find_secrets(documents(rows)).collect()}
    assert found == {1: [("owned", 2, 22), ("assign", 23, 43)], 2: [("owned", 4, 25)], 3: [("owned", 0, 21)], 4: [("access", 0, 18), ("hex", 19, 35)]}
    assert find_secrets(documents(ODD)).where("size(secrets) > 0").count() == 0


def test_only_widely_spread_credentials_are_examples(documents):
    # The credentials here are made up for the test. Ids that are multiples of 3 have one source.
    live, example = "aB3dE5gH7jK9mN1pQ3sT", "Zx9Cv8Bn7Mq6We5Rt4Yu3"
    rows = [(1, live), (2, f"copy {live}")] + [(3 * k, f"{k} {example}") for k in range(1, 13)]
    found = {r["doc_id"]: [tuple(s)[4:] for s in r["secrets"]] for r in find_secrets(documents(rows)).collect()}
    assert found == {1: [(2, 2, "live")], 2: [(2, 2, "live")]} | {3 * k: [(1, 12, "copied")] for k in range(1, 13)}
    by_source = find_secrets(documents(rows), repository="source").where("doc_id = 3").first()["secrets"][0]
    assert (by_source["repositories"], by_source["verdict"]) == (1, "live")


def test_main_text(spark):
    article = "The house at the end of the road was sold to a family that came from the north of the country."
    html = (
        f"<nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies for the good of all of the people on this site and more.</div>"
        f"<article><h1>A &amp; B</h1><p>{article}<br>\n More.</p></article><script>var a='<p>';</script><section id=comments><p>{article}</p></section><footer>&copy; x</footer>"
    )
    rows = spark.createDataFrame([(1, "u", html), (2, "u", None), (3, None, "plain <b"), (4, "u", "<p><b>")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(rows).collect()}
    assert found[1] == f"A & B\n\n{article} More." and found[2] == "" and found[4] == ""


def test_pages_whose_layout_names_a_sidebar_keep_their_text():
    text = "The house at the end of the road was sold to a family that came from the north of the country."
    aside = f'<div class="left sidebar-left">{text}</div><div id="comments">{text}</div>'
    for page in ('<body class="single has-sidebar"><p>{}</p>{}', '<body class="sidebar"><p>{}</p>{}', '<div class="with-nav comments-open"><p>{}</p></div>{}'):
        assert main_text(page.format(text, aside)) == text


def test_languages_without_stop_words_keep_their_text():
    text = "Talo tien päässä myytiin perheelle, joka muutti sinne maan pohjoisosasta viime vuoden keväällä."
    links = "<p>" + "<a href=x>Uutiset ja urheilu</a> " * 6 + "</p>"
    assert main_text(f"<body><div>{text}</div>{links}") == text
    assert main_text(f'<html lang="fi"><body><div>{text}</div>{links}') == text


def test_linked_paragraphs_of_an_article_stay_and_its_menus_go():
    text = "The house at the end of the road was sold to a family that came from the north of the country."
    see = "See <a href=x>The long title of another article on houses and their owners over the years</a>."
    menu = "<ul>" + "<li><a href=x>More on this</a>" * 3 + "</ul>"
    assert main_text(f"<article><p>{text}<p>{see}</p>{menu}<p>{text}").split("\n\n") == [text, see.replace("<a href=x>", "").replace("</a>", ""), text]


def test_broken_pages_take_linear_time():
    begin = time.process_time()
    for broken in ("<a ", '<a "', "<!", "<script ", "<b></x>", "<html ", "</a "):
        main_text(broken * (1_000_000 // len(broken)))
    assert time.process_time() - begin < 60  # hours, if each tag looked through the rest of the page


def test_messages_keep_all_but_linked_quotes(spark):
    # Invented messages.
    code = "Try this:\n\n\n    if x:\n        run()\n>>> run()\n  done"
    rows = [
        (1, 0, "user", "It fails. The log says nothing\nat all. Any idea?"),
        (1, 1, "assistant", f"> the log says nothing at all.\n\n{code}"),
        (1, 2, "user", "> Try that:\n\n> It fails. Never written.\nNo."),
        (1, 2, "user", "> Try that:\n\n> It fails. Never written.\nNo."),
        (None, 0, "user", "x" * 100_000),
    ]
    schema = "conv_id long, turn int, role string, text string"
    found = link_replies(spark.createDataFrame(rows, schema)).orderBy("conv_id", "turn").collect()
    assert [(r["text"], r["reply_to"], r["n_quotes"], r["n_linked"]) for r in found] == [
        (rows[4][3], None, 0, 0), (rows[0][3], None, 0, 0), (code, 0, 2, 1), (rows[2][3], None, 2, 0)
    ]
    assert link_replies(spark.createDataFrame([], schema)).count() == 0


def test_quotes_become_links(spark):
    # Invented messages.
    rows = [
        (1, 0, "user", "Shall we meet\non Monday?"),
        (1, 1, "assistant", "> shall we  meet on monday?\n\nYes."),
        (1, 2, "user", "> > Shall we meet\n> > on Monday?\n>\n> Yes.\n\nGood."),
        (1, 3, "user", "> never said\n\nWhat?"),
        (2, 0, None, None),
    ]
    found = link_replies(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).orderBy("conv_id", "turn").collect()
    assert [(r["text"], r["reply_to"], r["n_quotes"], r["n_linked"]) for r in found] == [
        ("Shall we meet\non Monday?", None, 0, 0), ("Yes.", 0, 1, 1), ("Good.", 1, 2, 2), ("> never said\n\nWhat?", None, 1, 0), ("", None, 0, 0)
    ]


def test_long_secrets_and_columns_named_like_the_operators_own(documents):
    """Made-up credentials whose first digit or capital comes late."""
    late = ["x" * 70 + "Y1", "1" + "z" * 200 + "Q", "k" * 90]
    rows = documents([(n, f"see {text} there") for n, text in enumerate(late)]).selectExpr("*", "1 AS _id", "2 AS _hash", "3 AS _text_hash", "4 AS value")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in find_secrets(rows).collect()}
    assert found == {0: [("owned", 4, 4 + len(late[0]))], 1: [("owned", 4, 4 + len(late[1]))], 2: []}
