"""Learned models reach high accuracy on texts that they haven't seen. All texts are made up."""

import pytest
from pyspark.sql import functions as F
from texts import ODD, frame, prose

from audora.llm import language, quality_rules, toxicity

WORDS = {"en": "the with house under morning bright walking thought", "de": "der mit haus unter morgen schön gehen gedanken ß", "fr": "le avec maison sous matin été aller pensée ç"}


def test_toxicity_on_new_texts(spark):
    text = lambda i: prose(i, 20 + i % 90) + (f" you grumblewort {prose(i + 999, 9)}" if i % 4 == 0 else "")
    rows = spark.createDataFrame([(text(i), int(i % 4 == 0)) for i in range(600)] + [(None, 1), ("", 0)], "text string, label int")
    model = toxicity.fit(rows)
    new = toxicity.score(frame(spark, [text(i) for i in range(1000, 1200)]), model, out="score").orderBy("doc_id").collect()
    assert [r.score >= 0.7 for r in new] == [i % 4 == 0 for i in range(1000, 1200)]
    odd = toxicity.score(frame(spark, ODD), model).collect()
    assert all(0 <= r.toxicity < 0.7 and r.score == "kept" for r in odd)


@pytest.mark.parametrize("labels", [[], [0, 0], [1]])
def test_toxicity_without_both_labels(spark, labels):
    model = toxicity.fit(spark.createDataFrame([("some text", x) for x in labels], "text string, label int"))
    assert 0 < toxicity.score(frame(spark, ["any"]), model).first().toxicity < 1


def test_language_on_new_texts(spark):
    text = lambda i, x: prose(i, 3 + i % 40, WORDS[x])
    rows = [(text(i, x), x) for i in range(150) for x in WORDS]
    model = language.fit(spark.createDataFrame([*rows, (None, "en"), ("x", None), ("123", "de")], "text string, lang string"))
    truth = [x for i in range(60) for x in WORDS]
    new = language.identify(frame(spark, [text(1000 + i // 3, x) for i, x in enumerate(truth)]), model).orderBy("doc_id").collect()
    assert sum(r.language.lang == x for r, x in zip(new, truth, strict=True)) >= 0.97 * len(truth)
    odd = language.identify(frame(spark, ODD), model).orderBy("doc_id").collect()
    assert [r.language.lang == "und" for r in odd] == [i < 4 for i in range(len(ODD))]
    assert all(0 <= r.language.score <= 1 for r in odd)


def test_language_without_examples(spark):
    model = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert language.identify(frame(spark, ["any"]), model).first().language.lang == "und"


def plain_statistics(text):
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text or "") if w]
    lines = [x for x in (text or "").split("\n") if x.strip(quality_rules.SPACES)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in quality_rules.SYMBOLS for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_counts(spark):
    texts = [*(t for t in ODD if not t or len(t) < 5000), "word " * 300, *(prose(i, 40, "a b c d") + "\n" + prose(i % 3, 9, "x| y# z") + "\n" for i in range(20)), "a b c a b c", "a a a a", "x y\n x y\nx y"]
    found = quality_rules.statistics(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found] == [plain_statistics(t) for t in texts]


def test_rules_recognise_poor_texts(spark):
    text = lambda i: prose(i, 80) if i % 3 else prose(i, 80).replace(" ", "### " if i % 2 else " | ")
    found = quality_rules.statistics(frame(spark, [text(i) for i in range(600)])).withColumn("poor", F.col("doc_id") % 3 == 0)
    rules = quality_rules.learn(found.where("doc_id < 400").drop("doc_id"))
    judged = found.where("doc_id >= 400").select("poor", quality_rules.verdict(rules).alias("kept")).collect()
    assert all(r.kept != r.poor for r in judged)
    assert quality_rules.learn(found.where("not poor").drop("doc_id")) == []
    assert quality_rules.learn(found.limit(0).drop("doc_id")) == []


def test_only_letters_make_a_language():
    assert [language.has_letter(t) for t in ["5²", "½ ①", "42_", "日", "x5", "é"]] == [False, False, False, True, True, True]


def test_rare_languages_are_learned(spark):
    """One made-up language with 40 of 6,000 rows, while about 300 rows are drawn for training."""
    common = [(f"{prose(i, 12)}", "en") for i in range(6000)]
    rare = [(prose(i, 12, "zuk vrij ploeg kxal qem wijf boxt hoeq"), "xx") for i in range(40)]
    model = language.fit(spark.createDataFrame(common + rare, "text string, lang string"), max_rows=300)
    assert model.languages == ["en", "xx"]
    found = language.identify(frame(spark, [prose(99, 12), prose(99, 12, "zuk vrij ploeg kxal qem wijf boxt hoeq")]), model).orderBy("doc_id").collect()
    assert [r.language.lang for r in found] == ["en", "xx"]
