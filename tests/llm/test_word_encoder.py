"""Word cache of the tokenizer used for packing."""

from tokenizers import Tokenizer

from tarmac.llm import packing


def test_early_words_stay_known_and_ids_do_not_change(monkeypatch):
    monkeypatch.setattr(packing, "CACHE", 40)
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        tokenizer_json = file.read()
    encoder = packing.WordEncoder(tokenizer_json)
    # made-up texts: two words that always come back, and many that never do
    texts = [f"river stones {' '.join(f'w{i}x{k}' for k in range(15))}." for i in range(12)]
    plain = Tokenizer.from_str(tokenizer_json)
    for text in texts:
        ids = next(encoder.encode([text]))
        assert ids == packing.np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    list(encoder.encode([""]))
    assert len(encoder.words) <= 40 and {"river", "stones"} <= set(encoder.words)
