"""Each pipeline stage on odd rows; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Found string, row_key string, leaks int"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "Found", "row_key", "leaks"]


def prose(seed: int, letters: str, words: int = 90) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words))


ITEM = prose(77, "abdeginorstu", 40)
FIRST = prose(0, "abdeginorstu")


@pytest.fixture(scope="module")
def rows():
    texts = {i: prose(i, "abdeginorstu" if i % 2 else "çéèlmpqvxyàê") for i in range(1, 41)}
    texts |= {50: FIRST, 51: FIRST, 52: FIRST.replace(FIRST.split()[50], "other"), 53: prose(5, "abdeginorstu", 20) + " " + ITEM + " " + prose(6, "abdeginorstu", 20),
              54: prose(8, "abdeginorstu") + " write to someone@mail.example.org", 55: prose(9, "abdeginorstu", 20_000), 60: None, 61: "", 62: " 12 ## \n"}
    made = [(i, x, None if i > 59 else "en" if i % 2 or i > 49 else "fr", "s", None, "f", None, i) for i, x in texts.items()]
    return [*made, made[0], (None, prose(99, "abdeginorstu"), None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(stage, spark, rows, folder):
    out = stage(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert out.columns == COLUMNS
    return sorted((tuple(r) for r in out.collect()), key=str)


def test_language_drops_only_texts_without_letters(spark, rows, folder):
    assert kept(P.known_language, spark, rows, folder) == sorted((r for r in rows if r[0] not in (60, 61, 62)), key=str)


def test_one_document_of_each_group_stays(spark, rows, folder):
    found = kept(P.distinct_documents, spark, rows, folder)
    # 50 to 52 are copies, the first row is there twice, and 60 and 61 are both empty.
    assert sorted(str(r[0]) for r in found) == sorted(str(r[0]) for r in rows[:-2] + rows[-1:] if r[0] not in (51, 52, 61))
    assert set(found) <= set(rows)


def test_documents_with_a_benchmark_item_go(spark, rows, folder):
    assert kept(P.without_benchmarks, spark, rows, folder) == sorted((r for r in rows if r[0] != 53), key=str)


def test_personal_data_is_masked_and_nothing_dropped(spark, rows, folder):
    found = kept(P.without_personal_data, spark, rows, folder)
    masked = [(r[0], r[1] and r[1].replace("someone@mail.example.org", "<email>")) for r in rows]
    assert sorted(str(r[:2]) for r in found) == sorted(map(str, masked))
    assert all(r[4] == (None if r[1] is None else len(r[1])) for r in found)


def test_packing_takes_every_document(spark, rows, folder):
    pieces = P.training_sequences(spark, spark.createDataFrame(rows, SCHEMA), folder).collect()
    assert sorted(str(r["doc_id"]) for r in pieces if r["piece"] == 0) == sorted(str(r[0]) for r in rows)
    total = sum(r["length"] for r in pieces)
    assert len({r["sequence_id"] for r in pieces}) <= -(-total // 4096) + 1


@pytest.mark.parametrize("name, stage", P.STAGES)
def test_no_documents(spark, folder, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0
