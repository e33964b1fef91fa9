"""Corpus operators against brute force, on small made-up texts with nulls, ties and repeats."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tarmac.llm import repeated_passages
from tarmac.llm.decontamination import contaminated_documents
from tarmac.llm.html import main_text
from tarmac.llm.language import UNKNOWN, identify_language, train_language_model
from tarmac.llm.near_duplicates import near_duplicates, one_of_each_class
from tarmac.llm.packing import best_fit, default_tokenizer, pack_documents
from tarmac.llm.personal_data import find_candidates, fixed_spans, masked, personal_data, train_span_classifier
from tarmac.llm.quality import quality_verdicts, text_counts
from tarmac.llm.repeated_passages import repeated_bytes
from tarmac.llm.sharding import document_sizes, shuffle_into_shards
from tarmac.llm.toxicity import Lexicon, learn_terms, toxicity_score, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, score string"


def sentence(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeginorstu", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows and ids, nulls, odd characters, and columns named like results."""
    base = sentence(1, 200)
    texts = {1: base, 2: base, 3: base.replace(base.split()[100], "changed"), 4: sentence(2), 5: "", 6: None, 7: "word", 8: "ß Σ\x1f été " + sentence(3),
             9: sentence(4, 3000), 10: "again and " * 300, 11: sentence(5) + "\n" + base, 12: "### \n\t 123"}
    rows = [(i, x, "en", "s", 0, "x", "y") for i, x in texts.items()]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = {i: [*tokenizer.encode(x, add_special_tokens=False).ids, 1] for i, x in texts}
    rows = pack_documents(docs, default_tokenizer(), capacity=1000).collect()
    assert sum(r["length"] for r in rows) == sum(len(ids[i]) for i, _ in texts)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"] and r["start"] == 1000 * r["piece"]
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1000


def test_best_fit_fills_bins():
    sizes = [6, 4, 5, 5, 3, 7, 10]
    assert sorted(sum(sizes[i] for i in b) for b in best_fit(sizes, 10)) == [10, 10, 10, 10]


def test_shards_are_even_and_reproducible(docs):
    rows = shuffle_into_shards(document_sizes(docs), 4)
    found = sorted(map(tuple, rows.collect()), key=str)
    assert found == sorted(map(tuple, shuffle_into_shards(document_sizes(docs.repartition(5)), 4).collect()), key=str)
    slots = Counter()
    for r in rows.orderBy("shard", "slot").collect():
        assert r["slot"] == slots[r["shard"]]
        slots[r["shard"]] += 1
    assert max(slots.values()) - min(slots.values()) <= 1 and sum(slots.values()) == 14


def test_languages(spark):
    words = {"en": "the of and that with from this which", "de": "der die und nicht auch einer mit für", "fr": "le la est une pour dans avec été"}
    rng = random.Random(3)
    rows = [(x, " ".join(rng.choices(w.split(), k=12))) for x, w in words.items() for _ in range(40)]
    train = spark.createDataFrame(rows, "lang string, text string")
    model = train_language_model(train)
    answers = train.select("lang", identify_language(train.text, model).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in answers) >= 118
    assert model.predict(None) == (UNKNOWN, 0.0) and train_language_model(train.limit(0)).predict(np.ones(2048)) == (UNKNOWN, 0.0)


def test_lexicon_tolerates_one_edit():
    lexicon = Lexicon(["worthless", "scum", "grumb*"])
    assert [lexicon.match(x) for x in ("worthless", "wortless", "worthlesss", "w0rthless", "scum", "scumm", "grumbling", "wordless", "")] == [0, 1, 1, 1, 0, 1, 0, None, None]


def test_toxicity_tells_labelled_texts_apart(spark):
    # Insults here are test input.
    rows = [(f"you stupid worthless idiot {sentence(i, 20)}", 1) for i in range(20)] + [(sentence(i, 20), 0) for i in range(100, 160)]
    data = spark.createDataFrame([*rows, (None, 0), ("", None)], "text string, toxic int")
    model = train_toxicity(data.select("text", "toxic", data.toxic.alias("doc_id")))
    scores = data.select("toxic", toxicity_score(data.text, model).alias("s")).collect()
    assert all((r["s"] >= 0.3) == (r["toxic"] == 1) for r in scores)


def test_learned_terms_tolerate_one_edit(spark):
    # The insult is made up for the test.
    rows = [(f"{sentence(i, 20)} zwickelfratz", 1) for i in range(20)] + [(sentence(i, 20), 0) for i in range(100, 160)]
    lexicon = Lexicon(learn_terms(spark.createDataFrame(rows, "text string, toxic int")))
    assert [lexicon.match(x) for x in ("zwickelfratz", "zwikelfratz", "zwackelfritz")] == [0, 1, None]


def test_main_text():
    page = ("<html><head><title>T</title><script>if (a < b) '</p>'</script></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy</div>"
            "<article><h1>Head &amp; more</h1><p>First <b>bold</b>\n text that goes on for a while.<p>Second&nbsp;part, also long enough.</p>"
            "<div class='comments'>I disagree</div></article><footer>&copy; me</footer>")
    assert main_text(page) == "Head & more\n\nFirst bold text that goes on for a while.\n\nSecond part, also long enough."
    assert main_text("") == "" and main_text("<p>") == ""


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    distinct = {x: shingles(x) for _, x in texts}
    links = {a: sum(a != b and len(s | t) > 0 and len(s & t) >= 0.8 * len(s | t) for b, t in distinct.items()) for a, s in distinct.items()}
    rows = near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["n_links"]) for r in rows) == Counter((i, links[x]) for i, x in texts)
    assert {r["doc_id"] for r in rows if r["class_id"] == 1} == {1, 2, 3}
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 4, 5, 7, 8, 9, 10, 11, 12]


def test_benchmark_items_are_found_whole_and_edited(spark):
    item = sentence(50, 40)
    words = item.split()
    words[10], words[25] = "other", "words"
    docs = spark.createDataFrame([(1, sentence(51) + " " + item), (2, " ".join(words)), (3, sentence(52)), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, sentence(53, 40)), (9, "too short"), (10, None)], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in contaminated_documents(docs, items).collect()) == [(1, 7), (2, 7)]
    assert contaminated_documents(docs, items.limit(0)).count() == 0


def test_text_counts():
    assert text_counts("a b c a b c\n\nx\nx #") == (9, 9, 1, 0, 6) and text_counts("x\nx\n") == (2, 2, 0, 1, 0) and text_counts("") == (0, 0, 0, 0, 0)


def test_quality_keeps_ordinary_texts(spark):
    rows = [(i, sentence(i), "en", "s") for i in range(60)] + [(99, " ".join(w + "###" for w in sentence(99).split()), "en", "s"), (100, None, None, None)]
    found = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert found.pop(99) == (False, False) and found.pop(100) == (True, False)
    assert set(found.values()) == {(False, True)}


def test_quality_rejects_menus(spark):
    # The menu is made up for the test.
    rows = [(i, sentence(i), "en", "s") for i in range(60)] + [(99, re.sub(r"(\S+ \S+) ", r"\1 | ", sentence(99)), "en", "s")]
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("not kept").collect()
    assert [(r["doc_id"], r["base_failed"]) for r in found] == [(99, False)]


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_passages_match_brute_force(docs, texts, crowded, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    data = [(i, x.encode()) for i, x in texts]
    uses = Counter(b[k:k + 400] for _, b in data for k in range(len(b) - 399))
    expected = Counter()
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if uses[b[k:k + 400]] > 1:
                gone[k:k + 400] = True
        spans = len(re.findall(b"1+", bytes(48 + gone.astype(np.uint8))))
        expected[i, len(b), int(gone.sum()), spans, hashlib.sha256(bytes(np.frombuffer(b, np.uint8)[~gone])).hexdigest()] += 1
    assert Counter(map(tuple, repeated_bytes(docs).collect())) == expected


def test_personal_data(spark):
    # Addresses, numbers and the credential are made up for the test.
    text = 'to a.b@mail.example.org, 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111 +1 (555) 010-9999 token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" end'
    assert [text[a:b] for _, a, b in fixed_spans(text)] == ["a.b@mail.example.org", "10.0.0.25", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data(docs).collect()}
    assert found[1]["n_secret"] == 1 and found[2]["spans"] == found[3]["spans"] == ""
    weights = train_span_classifier(docs.select(find_candidates("text").alias("spans")))
    out = docs.select(masked(docs.text, weights)).collect()
    assert out[0][0] == 'to <email>, 10.0.0.256 <ip> card <card> <phone> token = "<secret>" end' and out[1][0] is None


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for rows in (pack_documents(none, default_tokenizer()), shuffle_into_shards(document_sizes(none), 4), near_duplicates(none),
                 quality_verdicts(none), repeated_bytes(none), personal_data(none)):
        assert rows.count() == 0


def test_pipeline(spark):
    rows = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert rows.count() > 100
