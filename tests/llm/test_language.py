import random

import pyarrow as pa

from tessera.llm import language
from tessera.llm.language import fit_languages, identify_languages

SYLLABLES = {"en": "the ing th wh ed ly and of", "de": "sch ung ich ein der keit ä ü",
             "fr": "eau oi tion le ç é que ou", "es": "ción ñ do el que ar ó os"}


def build(rng, n):
    rows = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(rng.randrange(8, 90))]
        rows.append((i, " ".join(words), lang))
    return rows


def test_held_out_accuracy(documents):
    rows = build(random.Random(3), 600)
    docs = documents(rows, lang="string")
    model = fit_languages(docs.filter("doc_id < 400"))
    held = identify_languages(docs.filter("doc_id >= 400"), model).collect()
    assert sum(r.language.lang_pred == r.lang for r in held) >= 0.97 * len(held)
    assert all(0 <= r.language.score <= 1 for r in held)


def test_texts_without_letters_and_missing_labels(documents):
    odd = documents([(1, None, "en"), (2, "", None), (3, "12 !?\n", "en"), (4, "é", None)], lang="string")
    one = fit_languages(documents([(1, "only one language", "en"), (2, None, "de")], lang="string"))
    for model, last in ((None, "und"), (one, "en")):
        got = identify_languages(odd, model).orderBy("doc_id").collect()
        assert [r.language.lang_pred for r in got] == ["und", "und", "und", last]
    assert fit_languages(odd.limit(0)) is None


def test_short_texts_do_not_depend_on_their_neighbours(documents):
    model = fit_languages(documents(build(random.Random(5), 300), lang="string"))
    short = ["ja", "el", "of", "é", "a", "le", "und", "q"]
    alone = [[out.tolist() for out in model.predict(pa.array([text]))] for text in short]
    for order in (short, short[::-1], ["the wh", "", *short]):
        langs, scores = model.predict(pa.array(order))
        found = {text: [[lang], [score]] for text, lang, score in zip(order, langs, scores)}
        assert [found[text] for text in short] == alone


def test_the_sample_is_bounded(documents, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE", 40)
    rows = build(random.Random(6), 500) + [(1000 + k, "one text many times", "en") for k in range(500)]
    held = []
    monkeypatch.setattr(language, "LanguageModel", lambda x, langs: held.extend(langs))
    fit_languages(documents(rows, lang="string"))
    assert len(held) == 40 and set(held) == set(SYLLABLES)
