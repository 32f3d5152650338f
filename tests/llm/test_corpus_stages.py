"""All stages of the corpus pipeline in a row, over documents made up for the
test whose further columns have the names that the stages use themselves."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vehiclemarket.operators.groups import materialize, with_row_keys

OWN = ("score", "secrets", "runs", "row_key", "run", "words", "row", "lang_pred", "kept", "_row")


@pytest.mark.parametrize("written", [True, False])
def test_stages_keep_documents_and_their_columns(spark, written):
    rng = random.Random(2)
    english, german = "the cat and that hat with this dog", "der hut und die katze nicht auch das"
    texts = [" ".join(rng.choices((english, german)[i % 2].split(), k=80)) + f" {i}" for i in range(60)]
    texts[4] += ' password = "x7Kq93LmZp2R"'  # made up for the test
    rows = [(i, text, ("en", "de")[i % 2], f"s{i % 2}") for i, text in enumerate(texts)]
    rows += [(100, texts[0], "en", "s0"), (101, texts[1], None, "s1"), (102, "½ ¼ ²", "en", "s0"), (103, None, "en", "s0"), (None, texts[2] + " end", "en", "s0")]
    # A name of few words codes as another language, but says little.
    rows += [(104, "Mozart, Beethoven, Schubert, Liszt", "en", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.char_length("text"))
    docs = docs.withColumns({name: F.concat(F.lit(f"{name} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for name in OWN})
    docs = materialize(docs, "test-documents") if written else docs.cache()
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), "test-stage")
        seen[name] = docs.collect()
        for row in seen[name]:
            assert [row[c] for c in OWN] == [f"{c} {'none' if row.doc_id is None else row.doc_id}" for c in OWN]
            assert row.n_chars == len(row.text)
    labels = {r.doc_id: r.lang for r in seen["identify_languages"]}
    assert labels == {i: lang or "de" for i, _, lang, _ in rows if i not in (102, 103)}
    # The copies go; the text with one more word is a near copy of the third.
    assert {r.text for r in seen["drop_near_duplicates"]} <= {text for _, text, *_ in rows}
    assert {r.doc_id for r in seen["drop_near_duplicates"]} >= {i for i in range(60) if i != 2} - {0, 1} and len(seen["drop_near_duplicates"]) == 61
    assert [r.doc_id for r in seen["redact_secrets"] if "[secret]" in r.text] == [4]
    assert "x7Kq93LmZp2R" not in "".join(r.text for r in seen["mix_sources"])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert dict(packed.dtypes)["length"] == dict(packed.dtypes)["offset"] == "bigint"
    assert packed.select("doc_id").distinct().count() == len({r.doc_id for r in seen["mix_sources"]})


def test_row_keys_of_exploded_rows_differ(spark):
    twice = materialize(spark.range(20), "test-rows").withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    keyed = with_row_keys(twice, "key", "test-keys")
    assert keyed.select("key").distinct().count() == keyed.count() == 40
    plain = with_row_keys(materialize(spark.range(20).repartition(3), "test-rows"), "key", "test-keys")
    assert plain.select("key").distinct().count() == 20 and plain.columns == ["id", "key"]
