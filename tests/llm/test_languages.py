"""Language identification on held-out texts. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from logsift.llm.languages import identify_languages, predict_languages, train
from logsift.llm.tables import held_out

SYLLABLES = {"de": ["sch", "ung", "ein", "ver", "keit", "ich"], "fr": ["eau", "tion", "ou", "ê", "le", "ment"], "el": ["και", "το", "ων", "ους", "θη", "ρα"]}


def text(lang, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randrange(1, 4))) for _ in range(pick.randrange(3, 60)))


def test_held_out_texts_are_identified(spark):
    rows = [(k, text(lang, k), lang, "x") for k, lang in enumerate(["de"] * 200 + ["fr"] * 200 + ["el"] * 20)]
    odd = [(900, None, "de", "x"), (901, "", "de", "x"), (902, "12 ½ ?! _", None, "x"), (903, text("fr", 1) * 9000, None, "x"), (None, text("el", 1), "de", "x")]
    docs = spark.createDataFrame(rows + odd + odd[:1], "doc_id long, text string, lang string, score string")
    found = identify_languages(docs, training_documents=100)
    assert found.count() == docs.count() and found.where("score not between 0 and 1").count() == 0
    judged = docs.drop("score").join(found, "doc_id").where(held_out()).where("doc_id < 900")
    assert judged.count() > 50 and judged.where("lang != lang_pred").count() == 0
    odd_ones = {r["doc_id"]: r["lang_pred"] for r in found.where("doc_id >= 900 or doc_id is null").collect()}
    assert odd_ones == {900: "und", 901: "und", 902: "und", 903: "fr", None: "el"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in identify_languages(unlabelled).collect()} == {"und"}


def test_held_out_labels_are_never_learnt(spark):
    rows = [(k, text("de", k), "de") for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    swapped = docs.selectExpr("doc_id", "text", "if(crc32(cast(string(doc_id) as binary)) % 5 = 0, 'fr', lang) lang")
    assert train(swapped).languages == ["de"]
    assert predict_languages(docs.limit(0), train(docs.limit(0))).count() == 0
