"""Words that Python workers remember."""

from firstseen.llm import toxicity, words


def test_a_worker_keeps_one_word_memory():
    words._codes.clear()
    toxicity._buckets.clear()
    texts = [b"one two three", b"two four"]
    codes, counts = words.word_codes(texts)
    assert counts.tolist() == [3, 2] and len(words._codes) == 4
    terms = toxicity.text_terms(texts[0])
    assert len(terms) == 3 and len(toxicity._buckets) == 3 and not words._codes
    assert words.word_codes(texts)[0].tolist() == codes.tolist() and not toxicity._buckets
    assert sorted(toxicity.text_terms(texts[0])) == sorted(terms)
